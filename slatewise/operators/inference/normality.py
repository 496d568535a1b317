"""The Shapiro-Wilk normality test, following Royston (1995), Applied Statistics 44(4), Remark AS R94."""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import snap_to_zero
from slatewise.operators.inference.significance import SIGNIFICANCE_LEVEL
from slatewise.operators.ordered import add_row_index

# The approximation is valid for up to BLOCK_SIZE values and cannot resolve p-values below MIN_P_VALUE.
BLOCK_SIZE = 5_000
MIN_P_VALUE = 1e-6

# Royston's polynomial coefficients, lowest degree first: the corrections to the two largest weights, then the mean
# and log standard deviation of the transformed statistic for n <= 11 and for n > 11.
_WEIGHT_CORRECTIONS = (
    (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056),
    (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633),
)
_SMALL_SAMPLE_BOUND_COEFFS = (-2.273, 0.459)
_FEW_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_FEW_LOG_DEVIATION = (1.3822, -0.77857, 0.062767, -0.0020322)
_MANY_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_MANY_LOG_DEVIATION = (-0.4803, -0.082676, 0.0030302)


def _shapiro_weights(n: int) -> np.ndarray:
    """Return the weights for the upper half of the order statistics, largest first. The weights are antisymmetric."""
    if n == 3:
        return np.array([math.sqrt(0.5)])
    normal_scores = -np.array(
        list(map(NormalDist().inv_cdf, (np.arange(n // 2) + 0.625) / (n + 0.25)))
    )
    corrections = [
        polyval(n**-0.5, coeffs) for coeffs in _WEIGHT_CORRECTIONS[: 2 if n > 5 else 1]
    ]
    tail_weights = (
        normal_scores[: len(corrections)] / math.sqrt(2 * normal_scores @ normal_scores)
        + corrections
    )
    inner_scores = normal_scores[len(corrections) :]
    return np.concatenate(
        [
            tail_weights,
            inner_scores
            * math.sqrt(
                (0.5 - tail_weights @ tail_weights) / (inner_scores @ inner_scores)
            ),
        ]
    )


def _shapiro_p_value(w: float, n: int) -> float:
    if n == 3:
        return max(0.0, 6 / math.pi * math.asin(math.sqrt(w)) - 2)
    log_1_minus_w = math.log(max(1 - w, 1e-300))
    if n > 11:
        z = (log_1_minus_w - polyval(math.log(n), _MANY_MEAN)) / math.exp(
            polyval(math.log(n), _MANY_LOG_DEVIATION)
        )
    else:
        distance_to_bound = max(
            polyval(n, _SMALL_SAMPLE_BOUND_COEFFS) - log_1_minus_w, 1e-300
        )
        z = (-math.log(distance_to_bound) - polyval(n, _FEW_MEAN)) / math.exp(
            polyval(n, _FEW_LOG_DEVIATION)
        )
    return math.erfc(z / math.sqrt(2)) / 2


def _test_blocks(blocks: pd.Series) -> pd.DataFrame:
    weights = {n: _shapiro_weights(n) for n in set(map(len, blocks))}
    results = []
    for values in blocks:
        n, centered = len(values), values - values.mean()
        w = min(
            1.0,
            (weights[n] @ (centered[::-1] - centered)[: n // 2]) ** 2
            / (centered @ centered),
        )
        results.append((w, _shapiro_p_value(w, n)))
    return pd.DataFrame(results, columns=["w_statistic", "p_value"])


def shapiro_wilk(
    df: DataFrame, value_col: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Test each group for normality in consecutive blocks of ``BLOCK_SIZE`` values, so large groups are not truncated.

    Blocks that are constant or have fewer than three values are skipped.
    """
    indexed_df = add_row_index(
        df.select(*by, *order, value_col).dropna(subset=value_col),
        by,
        order,
        "_position",
    )
    blocks_df = (
        indexed_df.groupBy(
            *by, F.floor(F.col("_position") / BLOCK_SIZE).cast("int").alias("block_no")
        )
        .agg(
            F.count("*").alias("n_samples"),
            F.sort_array(F.collect_list(F.col(value_col).cast("double"))).alias(
                "values"
            ),
        )
        .where(
            (F.col("n_samples") >= 3) & (F.array_min("values") < F.array_max("values"))
        )
    )
    results_df = blocks_df.withColumn(
        "test",
        F.pandas_udf(_test_blocks, "w_statistic double, p_value double")("values"),
    )
    return results_df.select(
        *by,
        "block_no",
        "n_samples",
        "test.w_statistic",
        snap_to_zero(F.col("test.p_value"), MIN_P_VALUE).alias("p_value"),
        (F.col("test.p_value") > SIGNIFICANCE_LEVEL).alias("is_normal"),
    )
