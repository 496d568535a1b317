"""Generic features derived from any DataFrame based on its column types."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import as_indicator
from slatewise.functions.text import named
from slatewise.operators.frames import datetime_columns, measure_columns, nan_to_null
from slatewise.operators.moments import compute_column_moments
from slatewise.operators.quantiles import with_percentile_ranks


def add_datetime_parts(df: DataFrame) -> DataFrame:
    """Add the year, month, weekday (Monday is 0), hour and a weekend flag for each datetime column."""
    parts = {}
    for name in datetime_columns(df):
        timestamp = named(name)
        parts |= {
            f"{name}_year": F.year(timestamp),
            f"{name}_month": F.month(timestamp),
            f"{name}_dayofweek": F.weekday(timestamp),
            f"{name}_hour": F.hour(timestamp),
            f"{name}_is_weekend": as_indicator(F.weekday(timestamp) >= 5),
        }
    return df.withColumns(parts)


def add_ratios(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ratio of each column to every later one in ``columns``. Division by zero gives null."""
    values = {name: named(name).cast("double") for name in columns}
    ratios = {
        f"{a}_to_{b}_ratio": F.try_divide(values[a], values[b])
        for a, b in combinations(columns, 2)
    }
    return df.withColumns(ratios)


def add_zscores_and_percentile_ranks(
    df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add a z-score and a percentile rank for each of ``columns``."""
    zscores = {
        f"{name}_zscore": moments.zscore(named(name))
        for name, moments in compute_column_moments(df, columns).items()
    }
    ranked_df = with_percentile_ranks(
        df, {name: f"{name}_pct_rank" for name in columns}
    ).withColumns(zscores)
    new_columns = [
        f"{name}_{suffix}" for name in columns for suffix in ("zscore", "pct_rank")
    ]
    return ranked_df.select(*map(named, dict.fromkeys(df.columns + new_columns)))


def add_generic_features(df: DataFrame, max_columns: int = 5) -> DataFrame:
    """Add datetime parts, then ratios, z-scores and percentile ranks for the first ``max_columns`` measure columns.

    The columns are reselected at each step, so in a narrow table they can include derived features.
    """
    with_datetime_parts = add_datetime_parts(nan_to_null(df))
    with_ratios = add_ratios(
        with_datetime_parts, measure_columns(with_datetime_parts)[:max_columns]
    )
    return add_zscores_and_percentile_ranks(
        with_ratios, measure_columns(with_ratios)[:max_columns]
    )
