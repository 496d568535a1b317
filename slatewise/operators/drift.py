"""Detect drift in data distributions and model performance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.distributions import kolmogorov_upper_tail
from slatewise.functions.numeric import DECIMALS, holds, ratio_or_zero, snap_to_zero
from slatewise.operators.frames import unpivot_columns, measure_columns, present
from slatewise.operators.inference.significance import SIGNIFICANCE_LEVEL, MIN_P_VALUE
from slatewise.operators.ordered import CHUNK_COL, OrderedGroups, add_cumulative_sums
from slatewise.operators.quantiles import count_values, quantile
from slatewise.workspace import materialize, reusable

# Population stability index (PSI) thresholds for moderate and significant drift.
MODERATE_PSI_THRESHOLD = 0.1
SIGNIFICANT_PSI_THRESHOLD = 0.25

# Lower bound on a bin's share, so that an empty bin does not make the PSI infinite.
MIN_BIN_SHARE = 0.001

DEFAULT_BINS = 10


def _edges(bins: int, count_col: str) -> Column:
    """Aggregate cumulative counts into an array of distinct quantile bin edges."""
    quantiles = F.array(
        *[quantile(index / bins, count_col) for index in range(bins + 1)]
    )
    return F.array_distinct(
        F.transform(quantiles, lambda edge: F.round(edge, DECIMALS))
    )


def _with_bin(df: DataFrame, bins: int) -> DataFrame:
    """Assign ``value`` a left-closed ``bin`` from ``edges``. The last edge is inclusive; out of range gives null."""
    bin_index_sql = " + ".join(
        f"if(value >= get(edges, {index}), 1, 0)" for index in range(1, bins + 1)
    )
    in_range_sql = "value between get(edges, 0) and try_element_at(edges, -1)"
    return df.withColumn(
        "bin",
        F.expr(f"if({in_range_sql}, least({bin_index_sql}, size(edges) - 2), null)"),
    )


def _bin_shares(bins: int, weight: str) -> Column:
    """Aggregate each bin's share of the total weight. Out-of-range values still count towards the total."""
    return F.array(
        *[
            F.expr(f"try_divide(sum(if(bin = {n}, {weight}, 0)), sum({weight}))")
            for n in range(bins)
        ]
    )


def _psi(expected: Column, actual: Column) -> Column:
    def psi_term(expected_share: Column, actual_share: Column) -> Column:
        expected_share, actual_share = (
            F.greatest(share, F.lit(MIN_BIN_SHARE))
            for share in (expected_share, actual_share)
        )
        return (actual_share - expected_share) * F.log(actual_share / expected_share)

    return F.aggregate(
        F.zip_with(expected, actual, psi_term), F.lit(0.0), lambda acc, x: acc + x
    )


def interpret_psi(psi: Column) -> Column:
    """Map a PSI value to a drift severity label."""
    return (
        F.when(psi >= SIGNIFICANT_PSI_THRESHOLD, "Significant drift")
        .when(psi >= MODERATE_PSI_THRESHOLD, "Moderate drift")
        .otherwise("No drift")
    )


def alert_level(psi: Column, drifted: Column) -> Column:
    """Return ``critical`` for a significant PSI, ``warning`` for any other drift, and null otherwise."""
    return F.when(psi >= SIGNIFICANT_PSI_THRESHOLD, "critical").when(drifted, "warning")


def fit_baseline(
    df: DataFrame, columns: Sequence[str], bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute the bin ``edges`` and bin ``shares`` for each column that has non-null values."""
    counts = reusable(count_values(unpivot_columns(df, columns), ["column_name"]))
    cumulative_counts = add_cumulative_sums(counts, ["column_name"], ["value"], ["n"])
    edges = cumulative_counts.groupBy("column_name").agg(
        _edges(bins, "n").alias("edges")
    )
    binned = _with_bin(counts.join(F.broadcast(edges), "column_name"), bins)
    return binned.groupBy("column_name", "edges").agg(
        _bin_shares(bins, "n").alias("shares")
    )


def compute_psi(
    long_df: DataFrame,
    baseline: DataFrame,
    by: Sequence[Column | str] = (),
    bins: int = DEFAULT_BINS,
    keep_unfitted: bool = False,
) -> DataFrame:
    """Compute the PSI of long-format data against a fitted baseline, per column and group.

    This is a broadcast join (one row per column) and a single aggregation, so ``long_df`` can be a stream. Columns
    without a baseline are dropped or, with ``keep_unfitted``, kept with no bins and a PSI of 0.
    """
    non_null_df = long_df.filter(F.col("value").isNotNull())
    binned = _with_bin(
        non_null_df.join(
            F.broadcast(baseline), "column_name", "left" if keep_unfitted else "inner"
        ),
        bins,
    )
    expected = F.array(*[F.max(F.get("shares", index)) for index in range(bins)])
    shares_df = binned.groupBy("column_name", *by).agg(
        F.count("*").alias("n_values"),
        expected.alias("expected"),
        _bin_shares(bins, "1").alias("actual"),
        F.avg(F.col("bin").isNull().cast("int")).alias("out_of_range_share"),
    )
    psi = F.col("psi")
    return (
        shares_df.withColumn("psi", _psi(F.col("expected"), F.col("actual")))
        .withColumns(
            {
                "interpretation": interpret_psi(psi),
                "drifted": psi >= MODERATE_PSI_THRESHOLD,
            }
        )
        .drop("expected", "actual")
    )


def compare_distributions(
    long_df: DataFrame,
    keys: Sequence[str],
    bins: int = DEFAULT_BINS,
    keep_one_sided: bool = False,
) -> DataFrame:
    """Compute the PSI and two-sample Kolmogorov-Smirnov test per column; either can flag it as ``drifted``.

    ``long_df`` holds long-format values with an ``is_baseline`` flag, and ``keys`` identify each value's source column.
    Columns with values in only one sample are dropped or, with ``keep_one_sided``, kept with counts and null metrics.
    """
    is_baseline = F.col("is_baseline")
    per_value = long_df.dropna(subset=["value", "is_baseline"]).groupBy(*keys, "value")
    counts, _ = materialize(
        per_value.agg(
            F.count_if(is_baseline).alias("old"), F.count_if(~is_baseline).alias("new")
        )
    )
    cdf_diff = F.abs(
        F.try_divide("old_so_far", "old_total")
        - F.try_divide("new_so_far", "new_total")
    )
    column_stats = (
        add_cumulative_sums(counts, keys, ["value"], ["old", "new"])
        .filter((F.col("old_total") > 0) & (F.col("new_total") > 0))
        .groupBy(*keys)
        .agg(_edges(bins, "old").alias("edges"), F.max(cdf_diff).alias("ks_statistic"))
    )
    drift_df = (
        _with_bin(
            counts.join(
                F.broadcast(column_stats),
                list(keys),
                "left" if keep_one_sided else "inner",
            ),
            bins,
        )
        .groupBy(*keys)
        .agg(
            F.sum("old").alias("n_baseline"),
            F.sum("new").alias("n_current"),
            F.when(
                F.count("ks_statistic") > 0,
                _psi(_bin_shares(bins, "old"), _bin_shares(bins, "new")),
            ).alias("psi"),
            F.max("ks_statistic").alias("ks_statistic"),
        )
    )
    n = F.col("n_baseline").cast("double")
    m = F.col("n_current")
    p_value = snap_to_zero(
        kolmogorov_upper_tail(F.col("ks_statistic") * F.sqrt(n * m / (n + m))),
        MIN_P_VALUE,
    )
    drifted = (F.col("psi") >= MODERATE_PSI_THRESHOLD) | (
        F.col("p_value") < SIGNIFICANCE_LEVEL
    )
    return drift_df.withColumn("p_value", p_value).withColumn("drifted", drifted)


def unpivot_for_comparison(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Unpivot the ``columns`` (default: all measures) common to both tables for ``compare_distributions``."""
    common_columns = present(
        current,
        present(baseline, measure_columns(baseline) if columns is None else columns),
    )
    baseline_long, current_long = (
        unpivot_columns(df, common_columns) for df in (baseline, current)
    )
    return baseline_long.withColumn("is_baseline", F.lit(True)).unionByName(
        current_long.withColumn("is_baseline", F.lit(False))
    )


def compare_tables(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Run ``compare_distributions`` on two wide-format tables."""
    return compare_distributions(
        unpivot_for_comparison(baseline, current, columns), ["column_name"]
    )


def summarize_drift(drift_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize how many columns were checked, which of them drifted, and whether any did."""
    return drift_df.groupBy(*by).agg(
        F.count("*").alias("columns_checked"),
        F.count_if("drifted").alias("columns_drifted"),
        F.sort_array(
            F.collect_list(F.when(F.col("drifted"), F.col("column_name")))
        ).alias("drifted_columns"),
        (F.count_if("drifted") > 0).alias("overall_drift"),
    )


def detect_metric_drift(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    metric_col: str,
    window: int = 10,
    higher_is_better: bool = True,
) -> DataFrame:
    """Flag a metric as ``degraded`` when over 2 standard deviations worse than the previous ``window`` rows' mean."""
    groups = OrderedGroups(df, keys, [time_col], before=window)
    trailing_window = groups.window.rowsBetween(-window, -1)
    rolling_stats = {
        "historical_mean": F.avg(metric_col).over(trailing_window),
        "historical_std": snap_to_zero(F.stddev_pop(metric_col).over(trailing_window)),
    }
    z_score = snap_to_zero(
        ratio_or_zero(
            F.col(metric_col) - F.col("historical_mean"), F.col("historical_std")
        )
    )
    degradation = F.round("z_score", DECIMALS) * (-1 if higher_is_better else 1)
    stats_df = groups.slide(
        lambda chunked_df: chunked_df.withColumns(rolling_stats)
    ).drop(CHUNK_COL)
    return stats_df.withColumn("z_score", z_score).withColumn(
        "degraded", holds(degradation > 2)
    )
