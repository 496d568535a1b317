"""Numeric helpers that safely handle nulls, division by zero and constant columns."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences smaller than this are floating-point noise.
DECIMALS = 9
ZERO_TOLERANCE = 1e-9


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def as_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return holds(condition).cast("int")


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(add, terms, F.lit(0))


def number(value: float | None) -> Column:
    """Return a nullable double literal."""
    return F.lit(value).cast("double")


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def snap_to_zero(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with exactly 0."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the denominator is 0."""
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))


def bin_with_labels(value: Column, edges: Sequence[float], labels: Sequence) -> Column:
    """Return the label of the right-closed bin containing the value, or null if it falls outside all bins."""
    label_expr = F.when(value <= edges[0], None)
    for upper, label in zip(edges[1:], labels, strict=True):
        label_expr = label_expr.when(value <= upper, label)
    return label_expr


def _zero_if_constant(variance: Column, value: Column) -> Column:
    # Merging partial aggregates leaves a constant column with a variance near 1e-32, which callers would divide by.
    return variance * (F.min(value) < F.max(value)).cast("int")


def sample_variance(value: Column) -> Column:
    """Aggregate a column into its sample variance, which is exactly 0 for a constant column."""
    return _zero_if_constant(F.var_samp(value), value)


def population_variance(value: Column) -> Column:
    """Aggregate a column into its population variance, which is exactly 0 for a constant column."""
    return _zero_if_constant(F.var_pop(value), value)


def squared_norm(components: Iterable[Column]) -> Column:
    return sum_of(component * component for component in components)
