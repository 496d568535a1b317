"""Tail probabilities for test statistics.

Spark has no gamma or beta functions, so these are implemented as pandas UDFs. They run on aggregated rows (one
per test), never on the raw observations.
"""

import math
from collections.abc import Callable
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_LENTZ_FLOOR = 1e-300
_CONVERGENCE_TOLERANCE = 1e-14


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse_indices]


def _log_beta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    small, large = np.minimum(a, b), np.maximum(a, b)
    total = a + b
    # Use Stirling's series for the difference of two large log-gammas to avoid catastrophic cancellation.
    stirling = (
        small * (1 - np.log(total))
        - (large - 0.5) * np.log1p(small / large)
        + small / (12 * large * total)
    )
    return _log_gamma(small) + np.where(
        large > 1e4, stirling, _log_gamma(large) - _log_gamma(total)
    )


def _evaluate_continued_fraction(
    b0: np.ndarray, term_fn: Callable[[int, np.ndarray], tuple]
) -> np.ndarray:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` using Lentz's method.

    ``term_fn(n, rows)`` returns the coefficients ``an, bn`` for the given row indices.
    """

    def avoid_zero(values: np.ndarray) -> np.ndarray:
        return np.where(np.abs(values) < _LENTZ_FLOOR, _LENTZ_FLOOR, values)

    result = avoid_zero(b0)
    active_rows = np.arange(len(b0))
    c = result.copy()
    d = np.zeros(len(b0))
    for n in count(1):
        if not len(active_rows):
            break
        numerator, denominator = term_fn(n, active_rows)
        c = avoid_zero(denominator + numerator / c)
        d = 1 / avoid_zero(denominator + numerator * d)
        result[active_rows] *= c * d
        unconverged = np.abs(c * d - 1) > _CONVERGENCE_TOLERANCE
        active_rows = active_rows[unconverged]
        c = c[unconverged]
        d = d[unconverged]
    return result


def _f_tail(
    statistic: np.ndarray, between: np.ndarray, within: np.ndarray
) -> np.ndarray:
    """Compute the F upper tail via the regularised incomplete beta function (DLMF 8.17.22).

    Uses the symmetry relation where it converges faster.
    """
    odds = statistic * between / within
    use_symmetry = 1 / (1 + odds) > (within + 2) / (within + between + 4)
    a = np.where(use_symmetry, between, within) / 2
    b = np.where(use_symmetry, within, between) / 2
    odds = np.where(use_symmetry, 1 / odds, odds)

    def compute_term(n: int, rows: np.ndarray) -> tuple:
        m, p, q = n // 2, a[rows], b[rows]
        numerator = -(p + m) * (p + q + m) if n % 2 else m * (q - m)
        return numerator / ((p + n - 1) * (p + n) * (1 + odds[rows])), 1.0

    prefactor = (
        np.exp(-a * np.log1p(odds) - b * np.log1p(1 / odds) - _log_beta(a, b)) / a
    )
    tail = prefactor / _evaluate_continued_fraction(np.ones(len(a)), compute_term)
    return np.where(use_symmetry, 1 - tail, tail)


def _chi_square_tail(statistic: np.ndarray, degrees: np.ndarray) -> np.ndarray:
    """Compute the chi-square upper tail via the regularised upper incomplete gamma function (DLMF 8.9).

    Left of the mean (``x < a + 1``), uses the complement of the lower incomplete gamma function.
    """
    a, x = degrees / 2, statistic / 2
    is_left = x < a + 1

    def compute_term(n: int, rows: np.ndarray) -> tuple:
        shape = a[rows]
        point = x[rows]
        use_lower = is_left[rows]
        lower_numerator = (-(shape + n // 2) if n % 2 else n // 2) * point
        return (
            np.where(use_lower, lower_numerator, n * (shape - n)),
            np.where(use_lower, shape + n, point + 2 * n + 1 - shape),
        )

    tail = np.exp(a * np.log(x) - x - _log_gamma(a)) / _evaluate_continued_fraction(
        np.where(is_left, a, x + 1 - a), compute_term
    )
    return np.where(is_left, 1 - tail, tail)


def _kolmogorov_tail(statistic: np.ndarray) -> np.ndarray:
    """Compute the Kolmogorov upper tail, switching series at 1 so that a few terms are enough to converge."""
    k = np.arange(1, 9)[:, None]
    x = np.maximum(statistic, 0.01)
    large_x_tail = 2 * ((-1.0) ** (k - 1) * np.exp(-2 * (k * x) ** 2)).sum(axis=0)
    small_x_tail = 1 - math.sqrt(2 * math.pi) / x * np.exp(
        -(((2 * k - 1) * math.pi / x) ** 2) / 8
    ).sum(axis=0)
    return np.where(x < 1, small_x_tail, large_x_tail)


def _probability(tail_fn: Callable[..., np.ndarray], *args: Column) -> Column:
    """Apply ``tail_fn`` as a pandas UDF, returning null for rows with a null or non-finite argument."""

    @F.pandas_udf("double")
    def tail_probability(*columns: pd.Series) -> pd.Series:
        values = np.array(
            [column.to_numpy(dtype=float, na_value=np.nan) for column in columns]
        )
        is_finite = np.isfinite(values).all(axis=0)
        result = np.full(len(is_finite), np.nan)
        with np.errstate(divide="ignore"):
            result[is_finite] = np.clip(tail_fn(*values[:, is_finite]), 0, 1)
        return pd.Series(result)

    return tail_probability(*[arg.cast("double") for arg in args])


def f_upper_tail(
    statistic: Column, between_degrees: Column, within_degrees: Column
) -> Column:
    """Return the upper-tail p-value of an F statistic."""
    return _probability(_f_tail, statistic, between_degrees, within_degrees)


def t_two_sided(statistic: Column, degrees: Column) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return f_upper_tail(statistic * statistic, F.lit(1), degrees)


def chi_square_upper_tail(statistic: Column, degrees: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    return _probability(_chi_square_tail, statistic, degrees)


def kolmogorov_upper_tail(statistic: Column) -> Column:
    """Return the asymptotic upper-tail p-value of a scaled Kolmogorov-Smirnov statistic."""
    return _probability(_kolmogorov_tail, statistic)
