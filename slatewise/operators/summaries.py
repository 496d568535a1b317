"""Generic summary aggregations for charts and lists."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import ZERO_TOLERANCE
from slatewise.functions.text import named
from slatewise.operators.frames import unpivot_columns
from slatewise.operators.keyed import lookup
from slatewise.operators.ordered import add_cumulative_sums
from slatewise.operators.quantiles import count_values, quantile
from slatewise.workspace import reusable


def get_top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, descending: bool = False
) -> DataFrame:
    """Return the top ``k`` rows by a unique sort key, ranked from 1 as ``place``. Each task emits at most ``k``."""
    top_k_df = df.orderBy(*order_by, ascending=not descending).limit(k)
    keyed_row = F.struct(F.struct(*order_by).alias("key"), F.struct("*").alias("row"))
    ranked_df = top_k_df.agg(
        F.sort_array(F.collect_list(keyed_row), asc=not descending).alias("leaders")
    )
    return ranked_df.select(F.posexplode("leaders.row")).select(
        (F.col("pos") + 1).alias("place"), "col.*"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value of each column, most frequent first."""
    counts_df = count_values(
        unpivot_columns(df, columns, as_type="string"), ["column_name"]
    )
    return counts_df.withColumnRenamed("n", "n_rows").orderBy(
        "column_name", F.desc("n_rows"), "value"
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the sorted distinct non-null values of each column, for use as filter options."""
    return (
        unpivot_columns(df, columns, as_type="string")
        .dropna()
        .distinct()
        .orderBy("column_name", "value")
    )


def aggregate_with_total(df: DataFrame, by: str, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per group and append a grand total row with a null group key, even for empty input."""
    return (
        df.groupBy(by)
        .agg(*aggregates)
        .unionByName(df.agg(*aggregates), allowMissingColumns=True)
    )


def compute_box_plot_stats(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Compute exact quartiles, whiskers (the furthest values within 1.5 IQR) and the outlier count per group."""
    counts_df = reusable(
        count_values(
            df.select(*by, named(column).cast("double").alias("value")).dropna(), by
        )
    )
    quartiles_df = (
        add_cumulative_sums(counts_df, by, ["value"], ["n"])
        .groupBy(*by)
        .agg(
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
    )
    value = F.col("value")
    fence_offset = 1.5 * (F.col("q3") - F.col("q1")) + ZERO_TOLERANCE
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    return (
        lookup(counts_df, quartiles_df, by)
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_values"),
            *[F.max(name).alias(name) for name in ("q1", "median", "q3")],
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )
