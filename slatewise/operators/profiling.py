"""Exploratory data profiling for arbitrary tables.

Each function takes a mapping of names to tables and returns one long-format table with a ``dataset`` column. Columns
are selected by type and unpivoted, so the number of scans and shuffles does not grow with the number of columns.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import DECIMALS, ZERO_TOLERANCE, holds
from slatewise.functions.text import named, quoted
from slatewise.operators.frames import (
    alias_columns,
    datetime_columns,
    create_literal_df,
    unpivot_columns,
    measure_columns,
    nan_to_null,
    numeric_columns,
    text_columns,
    union_all,
    union_with_label,
)
from slatewise.operators.keyed import top_per_key
from slatewise.operators.ordered import add_cumulative_sums
from slatewise.operators.quantiles import count_values, quantile
from slatewise.workspace import materialize

Tables = Mapping[str, DataFrame]

# A table keyed by ``COLUMN_KEYS`` has at most one row per schema field, so it is safe to broadcast.
COLUMN_KEYS = ["dataset", "column_name"]

STRONG_CORRELATION_THRESHOLD = 0.7


def _create_metadata_df(tables: Tables, rows: list, schema: str) -> DataFrame:
    return create_literal_df(next(iter(tables.values())).sparkSession, rows, schema)


def _list_columns(
    tables: Tables, column_selector: Callable[[DataFrame], list[str]]
) -> DataFrame:
    rows = [
        (dataset, name)
        for dataset, df in tables.items()
        for name in column_selector(df)
    ]
    return _create_metadata_df(tables, rows, "dataset string, column_name string")


def _unpivot_numeric_columns(tables: Tables) -> DataFrame:
    return union_with_label(
        {name: unpivot_columns(df, measure_columns(df)) for name, df in tables.items()},
        "dataset",
    )


def _percent(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(100.0 * numerator, denominator)


def _compute_overview(df: DataFrame) -> DataFrame:
    columns = list(map(quoted, df.columns))
    null_count = F.expr(" + ".join(f"int({name} is null)" for name in columns))
    distinct_df = (
        nan_to_null(df)
        .groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .select("_copies", null_count.alias("_gaps"))
    )

    def weighted_sum(row_value: Column) -> Column:
        return F.coalesce(F.sum(F.col("_copies") * row_value.cast("int")), F.lit(0))

    n_rows = weighted_sum(F.lit(1))
    n_missing = weighted_sum(F.col("_gaps"))
    n_complete = weighted_sum(F.col("_gaps") == 0)
    metrics = {
        "n_rows": n_rows,
        "n_columns": F.lit(len(df.columns)),
        "numeric_columns": F.lit(len(numeric_columns(df))),
        "categorical_columns": F.lit(len(text_columns(df))),
        "datetime_columns": F.lit(len(datetime_columns(df))),
        "missing_cells": n_missing,
        "missing_pct": _percent(n_missing, n_rows * len(df.columns)),
        "complete_rows": n_complete,
        "complete_row_pct": _percent(n_complete, n_rows),
        "duplicate_rows": n_rows - F.count("*"),
    }
    return distinct_df.agg(*alias_columns(metrics))


def overview(tables: Tables) -> DataFrame:
    """Summarize each table's shape, column types, missing values, complete rows and duplicate rows."""
    return union_with_label(
        {name: _compute_overview(df) for name, df in tables.items()}, "dataset"
    )


def _count_missing_values(df: DataFrame) -> DataFrame:
    null_counts_sql = ", ".join(
        f"count_if({quoted(name)} is null)" for name in df.columns
    )
    counts_df = nan_to_null(df).selectExpr(
        "count(*) as n_rows", f"array({null_counts_sql}) as n_missing"
    )
    return counts_df.withColumn("column_name", F.lit(df.columns))


def missing_values(tables: Tables) -> DataFrame:
    """Return the columns that have missing values, with the count, percentage and table-level total."""
    total_missing = F.aggregate(
        "n_missing", F.lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    return (
        union_with_label(
            {name: _count_missing_values(df) for name, df in tables.items()}, "dataset"
        )
        .withColumn("dataset_missing", total_missing)
        .select(
            "dataset",
            "n_rows",
            "dataset_missing",
            F.inline(F.arrays_zip("column_name", "n_missing")),
        )
        .filter(F.col("n_missing") > 0)
        .withColumn("missing_pct", _percent(F.col("n_missing"), F.col("n_rows")))
        .select(*COLUMN_KEYS, "n_missing", "missing_pct", "dataset_missing")
    )


def numeric_distributions(tables: Tables) -> DataFrame:
    """Compute cumulative value counts for each measure column, as input to ``numeric_summary`` and ``outliers``."""
    counts_df = count_values(_unpivot_numeric_columns(tables), COLUMN_KEYS).withColumn(
        "mass", F.col("n") * F.col("value")
    )
    return add_cumulative_sums(counts_df, COLUMN_KEYS, ["value"], ["n", "mass"]).drop(
        "mass_so_far"
    )


def numeric_summary(
    tables: Tables, distributions_df: DataFrame | None = None
) -> DataFrame:
    """Compute summary statistics per measure column. Quantiles are exact; skewness and kurtosis are bias-corrected."""
    value = F.col("value")
    n = F.sum("n").cast("double")
    deviation = value - F.col("mass_total") / F.col("n_total")
    m2, m3, m4 = (F.sum(F.col("n") * deviation**power) / n for power in (2, 3, 4))

    def guard_statistic(min_count: int, statistic: Column) -> Column:
        return (
            F.when(n < min_count, None)
            .when(F.min(value) == F.max(value), 0.0)
            .otherwise(statistic)
        )

    metrics = {
        "n_values": F.sum("n"),
        "mean": F.max("mass_total") / n,
        "std": guard_statistic(2, F.sqrt(F.try_divide(m2 * n, n - 1))),
        "minimum": F.min(value),
        "q25": quantile(0.25),
        "median": quantile(0.5),
        "q75": quantile(0.75),
        "maximum": F.max(value),
    }
    skewness = F.try_divide(m3, m2**1.5)
    excess_kurtosis = F.try_divide(m4, m2 * m2) - 3
    metrics |= {
        "iqr": metrics["q75"] - metrics["q25"],
        "mode_value": F.min(F.struct(-F.col("n"), value))["value"],
        "cv": F.try_divide(metrics["std"], metrics["mean"]),
        "skewness": guard_statistic(
            3, F.try_divide(skewness * F.sqrt(n * (n - 1)), n - 2)
        ),
        "kurtosis": guard_statistic(
            4,
            F.try_divide(((n + 1) * excess_kurtosis + 6) * (n - 1), (n - 2) * (n - 3)),
        ),
    }
    stats_df = (
        (distributions_df or numeric_distributions(tables))
        .groupBy(COLUMN_KEYS)
        .agg(*alias_columns(metrics))
    )
    return (
        _list_columns(tables, measure_columns)
        .join(F.broadcast(stats_df), COLUMN_KEYS, "left")
        .fillna({"n_values": 0})
    )


def outliers(distributions_df: DataFrame) -> DataFrame:
    """Count values more than 1.5 IQR outside the quartiles, for each measure column that has any."""
    q1, q3 = quantile(0.25), quantile(0.75)
    bounds_df = distributions_df.groupBy(COLUMN_KEYS).agg(
        F.round(q1 - 1.5 * (q3 - q1), DECIMALS).alias("lower_bound"),
        F.round(q3 + 1.5 * (q3 - q1), DECIMALS).alias("upper_bound"),
    )
    return (
        distributions_df.join(F.broadcast(bounds_df), COLUMN_KEYS)
        .filter(~F.col("value").between(F.col("lower_bound"), F.col("upper_bound")))
        .groupBy(*COLUMN_KEYS, "lower_bound", "upper_bound")
        .agg(
            F.sum("n").alias("n_outliers"),
            _percent(F.sum("n"), F.max("n_total")).alias("pct_outliers"),
        )
    )


def histograms(tables: Tables, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins spanning each measure column's range. A constant column has one bin."""
    values_df = (
        _unpivot_numeric_columns(tables)
        .dropna(subset="value")
        .withColumn("n", F.lit(1))
    )
    ranges_df = values_df.groupBy(COLUMN_KEYS).agg(
        F.min("value").alias("column_min"), F.max("value").alias("column_max")
    )
    low = F.col("column_min")
    high = F.col("column_max")
    last_bin = F.when(low < high, bins - 1).otherwise(0)
    bin_index = F.least(
        last_bin,
        F.floor(
            F.try_divide(bins * (F.col("value") - low), high - low) + ZERO_TOLERANCE
        ),
    )
    binned_df = values_df.join(F.broadcast(ranges_df), COLUMN_KEYS).withColumn(
        "bin_no", bin_index.cast("int")
    )
    empty_bins_df = ranges_df.withColumns(
        {"bin_no": F.explode(F.sequence(F.lit(0), last_bin)), "n": F.lit(0)}
    )
    grouped = union_all([binned_df, empty_bins_df]).groupBy(
        *COLUMN_KEYS, "bin_no", "column_min", "column_max"
    )
    return grouped.agg(F.sum("n").alias("n_values"))


def categorical_summary(tables: Tables, top_n: int = 10) -> DataFrame:
    """Return the most frequent values of each text column, with its exact distinct and null counts."""
    unpivoted_dfs = {
        name: unpivot_columns(df, text_columns(df), as_type="string")
        for name, df in tables.items()
    }
    counts_df = (
        union_with_label(unpivoted_dfs, "dataset")
        .groupBy(*COLUMN_KEYS, "value")
        .agg(F.count("*").alias("n"))
    )
    is_null = F.col("value").isNull()
    totals_df = counts_df.groupBy(COLUMN_KEYS).agg(
        F.count("value").alias("n_unique"),
        F.sum(F.when(is_null, F.col("n"))).alias("null_count"),
    )
    # Rank nulls last and filter them out afterwards, so that both branches reuse the same shuffle.
    top_values_df = top_per_key(
        counts_df, COLUMN_KEYS, [is_null, F.desc("n"), "value"], top_n, "place"
    ).filter(~is_null)
    top_values_df = top_values_df.select(
        *COLUMN_KEYS,
        "place",
        F.col("value").alias("top_value"),
        F.col("n").alias("n_rows"),
    )
    return (
        _list_columns(tables, text_columns)
        .join(top_values_df, COLUMN_KEYS, "left")
        .join(F.broadcast(totals_df), COLUMN_KEYS, "left")
        .fillna({"place": 1, "n_rows": 0, "n_unique": 0, "null_count": 0})
    )


def _explode_column_pairs(df: DataFrame, first_pair_id: int) -> DataFrame:
    """Explode each row into one row per pair of non-missing measures. Integer pair IDs keep the grouping cheap."""
    pairs = enumerate(combinations(map(quoted, measure_columns(df)), 2), first_pair_id)
    structs_sql = ", ".join(
        f"({pair_id}, double({x}), double({y}))" for pair_id, (x, y) in pairs
    )
    return df.select(
        F.inline(
            F.expr(f"array({structs_sql})").cast(
                "array<struct<pair int, x double, y double>>"
            )
        )
    ).dropna()


def correlations(tables: Tables) -> DataFrame:
    """Compute the Pearson correlation of each pair of measure columns, using the rows that have both values."""
    column_pairs, exploded_dfs = [], []
    for dataset, df in tables.items():
        exploded_dfs.append(_explode_column_pairs(df, len(column_pairs)))
        column_pairs += [
            (dataset, *pair) for pair in combinations(measure_columns(df), 2)
        ]
    rows = [(pair_id, *names) for pair_id, names in enumerate(column_pairs)]
    pairs_df = _create_metadata_df(
        tables, rows, "pair int, dataset string, column_1 string, column_2 string"
    )

    # ``corr`` raises on a constant column in ANSI mode.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = F.when(
        both_vary,
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")),
    )
    stats_df = (
        union_all(exploded_dfs)
        .groupBy("pair")
        .agg(F.count("*").alias("n_pairs"), pearson.alias("correlation"))
    )
    return (
        pairs_df.join(F.broadcast(nan_to_null(stats_df)), "pair", "left")
        .drop("pair")
        .fillna({"n_pairs": 0})
        .withColumn(
            "is_high", holds(F.abs("correlation") > STRONG_CORRELATION_THRESHOLD)
        )
    )


def strong_correlations(tables: Tables) -> DataFrame:
    """Return the strongly correlated column pairs, sorted by descending absolute correlation."""
    strong_df = correlations(tables).filter("is_high").drop("is_high")
    return strong_df.orderBy(
        F.abs("correlation").desc(), "dataset", "column_1", "column_2"
    )


def approximate_profile(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, distinct counts and quartiles of each column per group, in one pass with fixed-size sketches.

    Distinct counts have a relative error of about 1 percent, and quartiles a rank error of at most 0.1 percent.
    """
    measure_cols = measure_columns(df)

    def profile_column(name: str) -> Column:
        value = named(name)
        quartiles = F.lit(None).cast("array<double>")
        if name in measure_cols:
            quartiles = F.percentile_approx(
                value.cast("double"), [0.25, 0.5, 0.75], 1_000
            )
        distinct_count = F.hll_sketch_estimate(
            F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 15)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value).alias("n_values"),
            distinct_count.alias("n_unique"),
            *[
                F.get(quartiles, index).alias(label)
                for index, label in enumerate(("q25", "median", "q75"))
            ],
        )

    column_profiles = F.array(*map(profile_column, df.drop(*group_cols).columns)).alias(
        "sketches"
    )
    return (
        nan_to_null(df)
        .groupBy(*group_cols)
        .agg(column_profiles)
        .select(*group_cols, F.inline("sketches"))
    )


def _to_report_section(
    profile_df: DataFrame, column: str | None = "column_name", item: str | None = None
) -> DataFrame:
    id_columns = {
        alias: F.col(source_col) if source_col else F.lit(None).cast("string")
        for alias, source_col in (("_column", column), ("item", item))
    }
    metric_cols = [
        name for name in profile_df.columns if name not in ("dataset", column, item)
    ]
    unpivoted_df = unpivot_columns(
        profile_df.withColumns(id_columns), metric_cols, keep=["dataset", *id_columns]
    )
    return unpivoted_df.toDF("dataset", "column_name", "item", "metric", "value")


def build_full_report(tables: Tables) -> DataFrame:
    """Combine all profiles into rows of ``section``, ``dataset``, ``column_name``, ``item``, ``metric`` and ``value``.

    Where applicable, ``item`` is the data type, frequent value or second column that the metric refers to.
    """
    distributions_df, _ = materialize(numeric_distributions(tables))
    type_rows = [
        (name, *column, position)
        for name, df in tables.items()
        for position, column in enumerate(df.dtypes, 1)
    ]
    numeric_df = _to_report_section(numeric_summary(tables, distributions_df))
    report_df = union_with_label(
        {
            "overview": _to_report_section(overview(tables), column=None),
            "types": _to_report_section(
                _create_metadata_df(
                    tables,
                    type_rows,
                    "dataset string, column_name string, type string, place int",
                ),
                item="type",
            ),
            "numeric": numeric_df,
            "categorical": _to_report_section(
                categorical_summary(tables), item="top_value"
            ),
            "missing_values": _to_report_section(missing_values(tables)),
            "correlations": _to_report_section(
                correlations(tables), column="column_1", item="column_2"
            ),
            "outliers": _to_report_section(outliers(distributions_df)),
        },
        "section",
    )
    is_shape_metric = (F.col("section") == "numeric") & F.col("metric").isin(
        "iqr", "mode_value", "skewness", "kurtosis"
    )
    return report_df.withColumn(
        "section", F.when(is_shape_metric, "distributions").otherwise(F.col("section"))
    )
