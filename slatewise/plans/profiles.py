"""Jobs that profile the five core datasets without deduplicating them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.hashing import checksum
from slatewise.operators import profiling, summaries
from slatewise.operators.frames import nan_to_null, union_with_label
from slatewise.sources.tables import read_core_datasets, read_table


def eda_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all profiles of the core datasets into one long-format table of sections and metrics."""
    return profiling.build_full_report(read_core_datasets(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, column types, missing values and duplicate rows of each core dataset."""
    return profiling.overview(read_core_datasets(spark, data_dir))


def dataset_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a row count and an order-independent checksum of each core dataset, for comparing copies."""
    checksums = {
        name: df.agg(F.count("*").alias("n_rows"), checksum(df).alias("checksum"))
        for name, df in read_core_datasets(spark, data_dir).items()
    }
    return union_with_label(checksums, "dataset")


def dataset_previews(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first and last rows of each core dataset by id, as JSON with missing values as empty strings."""

    def build_preview(df: DataFrame) -> DataFrame:
        string_columns = [
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in df.columns
        ]
        head_and_tail = {
            side: summaries.get_top_k_rows(
                nan_to_null(df), df.columns, rows, descending=side == "tail"
            )
            for side in ("head", "tail")
        }
        record = F.to_json(F.struct(*string_columns)).alias("record")
        return union_with_label(head_and_tail, "side").select(
            "side", "place", F.col(df.columns[0]).alias("row_id"), record
        )

    return union_with_label(
        {
            name: build_preview(df)
            for name, df in read_core_datasets(spark, data_dir).items()
        },
        "dataset",
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute central tendency, dispersion and shape statistics for each numeric column."""
    return profiling.numeric_summary(read_core_datasets(spark, data_dir))


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distinct count, null count and ten most frequent values of each string column."""
    return profiling.categorical_summary(read_core_datasets(spark, data_dir))


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that have missing values, with counts and percentages."""
    return profiling.missing_values(read_core_datasets(spark, data_dir))


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of each dataset."""
    return profiling.correlations(read_core_datasets(spark, data_dir))


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return highly correlated column pairs, strongest first."""
    return profiling.strong_correlations(read_core_datasets(spark, data_dir))


def profile_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outliers in each numeric column using the interquartile range (IQR) rule."""
    return profiling.outliers(
        profiling.numeric_distributions(read_core_datasets(spark, data_dir))
    )


def column_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 30
) -> DataFrame:
    """Compute a histogram with equal-width bins for each numeric column."""
    return profiling.histograms(read_core_datasets(spark, data_dir), bins)


def profile_entries_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ``user_entries``, the largest table, by month using approximate quartiles and distinct counts."""
    entries = read_table(spark, data_dir, "user_entries").dropna(subset="entry_time")
    monthly = entries.withColumn(
        "month_start", F.trunc(F.col("entry_time").cast("date"), "month")
    )
    return profiling.approximate_profile(
        monthly.drop("entry_id", "entry_time"), ["month_start"]
    )
