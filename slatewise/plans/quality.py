"""Data quality jobs that validate and clean the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.numeric import number
from slatewise.operators import cleaning, validation
from slatewise.operators.frames import measure_columns, union_with_label
from slatewise.sources.tables import read_deduplicated, read_raw, read_table
from slatewise.sources.versions import publish, publish_report
from slatewise.workspace import map_concurrently, materialize, output_folder


def _publish_filtered_rows(
    filtered_df: DataFrame, n_before: int, path: str, **metrics
) -> DataFrame:
    published_df = publish(filtered_df, path)
    n_after = published_df.count()
    counts = {
        "initial_rows": n_before,
        "final_rows": n_after,
        "rows_removed": n_before - n_after,
    }
    publish_report(filtered_df.sparkSession, f"{path}_report", **counts, **metrics)
    return published_df


def _run_preset_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    checks_by_table = {
        name: validation.validate(read_raw(spark, data_dir, name), rules)
        for name, rules in validation.PRESET_RULES.items()
    }
    return union_with_label(checks_by_table, "dataset")


def validate_datasets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate players, profiles and contests against the preset rules. Also writes issue and summary reports."""
    folder = output_folder(spark, output_dir)
    checks = publish(_run_preset_checks(spark, data_dir), f"{folder}/validation_checks")
    reports = {
        "issues": validation.issues(checks),
        "summary": validation.summarize_checks(checks, ["dataset"]),
    }
    map_concurrently(
        spark,
        lambda name: publish(reports[name], f"{folder}/validation_{name}"),
        reports,
    )
    return checks


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validation summary row each for players, profiles and contests, without writing any output."""
    return validation.summarize_checks(_run_preset_checks(spark, data_dir), ["dataset"])


def clean_players(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Clean the players table. Sparse columns are dropped from the written table and returned as nulls."""
    players = read_raw(spark, data_dir, "players")
    cleaned = cleaning.clean(players)
    published_df = _publish_filtered_rows(
        cleaned.table,
        players.count(),
        f"{output_folder(spark, output_dir)}/clean_players",
        initial_columns=len(players.columns),
        final_columns=len(cleaned.table.columns),
        dropped_columns=cleaned.dropped_columns,
    )
    column_types = dict(players.dtypes) | dict.fromkeys(
        measure_columns(players), "double"
    )
    restored_df = published_df.withColumns(
        {name: F.lit(None) for name in cleaned.dropped_columns}
    )
    return restored_df.select(
        *[F.col(name).cast(data_type) for name, data_type in column_types.items()]
    )


def dedup_double_submissions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate entries by user, contest and lineup, keeping the lowest ``entry_id``."""
    entries = read_raw(spark, data_dir, "user_entries")
    deduped_df = cleaning.deduplicate(
        entries, ["user_id", "contest_id", "lineup"], order=["entry_id"]
    )
    return _publish_filtered_rows(
        deduped_df,
        entries.count(),
        f"{output_folder(spark, output_dir)}/first_submissions",
    )


def filter_entry_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 1.5,
    output_dir: str | None = None,
) -> DataFrame:
    """Keep entries whose score, payout and rank are all within ``threshold`` standard deviations of the mean."""
    columns = ("user_id", "contest_id", "total_score", "payout", "rank")
    entries, n_entries = materialize(
        read_deduplicated(spark, data_dir, "user_entries", *columns)
    )
    inliers_df = cleaning.drop_outliers_zscore(entries, threshold)
    return _publish_filtered_rows(
        inliers_df, n_entries, f"{output_folder(spark, output_dir)}/typical_entries"
    )


def impute_profile_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric profile values with each strategy. Sparse columns are returned as nulls."""
    profiles = read_table(spark, data_dir, "user_profiles")
    columns = measure_columns(profiles)
    sparse_columns = cleaning.find_sparse_columns(profiles.select(*columns))
    numeric_df = profiles.select("user_id", *columns).drop(*sparse_columns)
    imputed_dfs = map_concurrently(
        spark,
        lambda strategy: cleaning.impute_numeric(numeric_df, strategy),
        cleaning.IMPUTE_STRATEGIES,
    )
    combined_df = union_with_label(
        dict(zip(cleaning.IMPUTE_STRATEGIES, imputed_dfs)), "strategy"
    )
    return combined_df.withColumns(
        {name: number(None) for name in sparse_columns}
    ).select("user_id", "strategy", *columns)
