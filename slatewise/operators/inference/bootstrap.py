"""Percentile bootstrap confidence intervals for the mean, median and standard deviation of groups of any size.

A resample is fully described by its draw count for each distinct value, which follows a multinomial distribution. The
sorted distinct values are split into chunks that are resampled in separate tasks, so the cost scales with the number
of distinct values rather than the row count, and each resample is still an exact resample of the whole group.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.operators.ordered import add_cumulative_sums
from slatewise.operators.quantiles import count_values, quantile
from slatewise.workspace import materialize

STATISTICS = ("mean", "median", "std")

# Each task holds _CHUNK_VALUES x _BATCH_RESAMPLES draw counts in memory at a time.
_CHUNK_VALUES = 2_048
_BATCH_RESAMPLES = 1_000

_PARTIAL_AGGREGATES = ("total", "squares", "middle")


def _count_draws_below_rank(
    rank: int, n: int, n_resamples: int, seed: list[int]
) -> np.ndarray:
    """Count how many of each resample's ``n`` draws come from the ``rank`` smallest rows.

    The draws are split binomially at each node of a fixed binary tree over the ranks. Each node has its own
    deterministic seed, so all chunks compute the same split without coordination.
    """
    low, high = 0, n
    draws_below = np.zeros(n_resamples, dtype=np.int64)
    draws_in_range = np.full(n_resamples, n)
    while low < rank < high:
        mid = (low + high) // 2
        draws_left = np.random.default_rng([*seed, 0, low, high]).binomial(
            draws_in_range, (mid - low) / (high - low)
        )
        if rank < mid:
            high, draws_in_range = mid, draws_left
        else:
            low = mid
            draws_below = draws_below + draws_left
            draws_in_range = draws_in_range - draws_left
    return draws_below if rank == low else draws_below + draws_in_range


def _resample_chunks(chunks: pd.DataFrame) -> pd.DataFrame:
    """Compute each chunk's contribution to the centered sum, sum of squares and median of every resample in a batch."""
    partials = []
    for chunk in chunks.itertuples():
        n, start, n_rows = (
            int(chunk.n_values),
            int(chunk.start),
            int(chunk.counts.sum()),
        )
        seed = [int(chunk.seed), int(chunk.first_resample)]
        draw_start, draw_end = (
            _count_draws_below_rank(rank, n, chunk.resamples, seed)
            for rank in (start, start + n_rows)
        )
        draws = np.random.default_rng([*seed, 1, start]).multinomial(
            draw_end - draw_start, chunk.counts / n_rows
        )
        cum_draws = draw_start[:, None] + draws.cumsum(axis=1)
        median_weights = sum(
            (cum_draws - draws <= rank) & (rank < cum_draws)
            for rank in ((n - 1) // 2, n // 2)
        )
        deviations = chunk.points - chunk.centre
        partials.append(
            (
                draws @ deviations,
                draws @ deviations**2,
                median_weights @ chunk.points / 2,
            )
        )
    return pd.DataFrame(partials, columns=_PARTIAL_AGGREGATES)


def _compute_replicates(
    values_df: DataFrame,
    n_distinct: int,
    by: Sequence[str],
    n_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute the mean, median and standard deviation of every resample of every group."""
    chunks_df = values_df.groupBy(*by, "n_values", "chunk").agg(
        F.max("centre").alias("centre"),
        F.min(F.col("n_so_far") - F.col("n")).alias("start"),
        F.sort_array(F.collect_list(F.struct("value", "n"))).alias("cells"),
    )
    first_resample = F.col("first_resample")
    batches_df = chunks_df.withColumn(
        "first_resample",
        F.explode(
            F.sequence(F.lit(0), F.lit(n_resamples - 1), F.lit(_BATCH_RESAMPLES))
        ),
    )
    # These rows are few but expensive to process, so set the partition count explicitly. AQE would coalesce by size.
    n_partitions = max(
        values_df.sparkSession.sparkContext.defaultParallelism,
        min(n_distinct // (8 * _CHUNK_VALUES), 100_000),
    )
    udf_input = F.struct(
        F.col("cells.value").alias("points"),
        F.col("cells.n").alias("counts"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 32).alias("seed"),
        F.least(F.lit(_BATCH_RESAMPLES), n_resamples - first_resample).alias(
            "resamples"
        ),
        "n_values",
        "centre",
        "start",
        first_resample,
    )
    resample_udf = F.pandas_udf(
        _resample_chunks,
        ", ".join(f"{name} array<double>" for name in _PARTIAL_AGGREGATES),
    )
    mean_shift = F.sum("col.total") / F.col("n_values")
    return (
        batches_df.repartition(n_partitions, *by, "chunk", first_resample)
        .withColumn("shares", resample_udf(udf_input))
        .select(*by, "n_values", "centre", first_resample, "shares.*")
        .select(
            *by,
            "n_values",
            "centre",
            first_resample,
            F.posexplode(F.arrays_zip(*_PARTIAL_AGGREGATES)),
        )
        .groupBy(*by, "n_values", first_resample, "pos")
        .agg(
            (F.max("centre") + mean_shift).alias("mean"),
            F.sum("col.middle").alias("median"),
            F.sqrt(
                F.greatest(
                    F.sum("col.squares") / F.col("n_values") - mean_shift * mean_shift,
                    F.lit(0.0),
                )
            ).alias("std"),
        )
    )


def bootstrap_intervals(
    df: DataFrame,
    value_col: str,
    by: Sequence[str] = (),
    n_resamples: int = 10_000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return the point estimate, confidence interval and standard error for each group and statistic.

    ``std`` is the population standard deviation.
    """
    counts_df = count_values(
        df.select(*by, F.col(value_col).cast("double").alias("value")).dropna(
            subset="value"
        ),
        by,
    )
    weighted_df = counts_df.withColumns(
        {"mass": F.col("n") * F.col("value"), "distinct": F.lit(1)}
    )
    values_df, n_distinct = materialize(
        add_cumulative_sums(
            weighted_df, by, ["value"], ["n", "mass", "distinct"]
        ).select(
            *counts_df.columns,
            "n_so_far",
            "n_total",
            F.col("n_total").alias("n_values"),
            (F.col("mass_total") / F.col("n_total")).alias("centre"),
            F.floor(F.col("distinct_so_far") / _CHUNK_VALUES).alias("chunk"),
        )
    )
    estimates_df = values_df.groupBy(*by, "n_values").agg(
        F.max("centre").alias("mean"),
        quantile(0.5).alias("median"),
        F.sqrt(
            F.sum(F.col("n") * (F.col("value") - F.col("centre")) ** 2)
            / F.col("n_values")
        ).alias("std"),
    )

    def unpivot_statistics(stats_df: DataFrame, output_col: str) -> DataFrame:
        return stats_df.unpivot(
            [*by, "n_values"], list(STATISTICS), "statistic", output_col
        )

    replicates_df = unpivot_statistics(
        _compute_replicates(values_df, n_distinct, by, n_resamples, seed), "replicate"
    )
    bounds = F.percentile("replicate", [(1 - confidence) / 2, (1 + confidence) / 2])
    return (
        replicates_df.unionByName(
            unpivot_statistics(estimates_df, "estimate"), allowMissingColumns=True
        )
        .groupBy(*by, "statistic", "n_values")
        .agg(
            F.max("estimate").alias("point_estimate"),
            bounds[0].alias("ci_lower"),
            bounds[1].alias("ci_upper"),
            F.stddev_pop("replicate").alias("std_error"),
        )
    )
