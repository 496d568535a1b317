"""Generic data cleaning: deduplication, sparse column removal, imputation, type inference and outlier handling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import ZERO_TOLERANCE, all_of, holds, number, sum_of
from slatewise.functions.text import infer_common_type, named, quoted
from slatewise.operators.frames import (
    unpivot_columns,
    measure_columns,
    nan_to_null,
    present,
    require_columns,
    text_columns,
)
from slatewise.operators.keyed import first_per_key
from slatewise.operators.moments import compute_column_moments
from slatewise.operators.quantiles import column_quantiles, count_values
from slatewise.workspace import materialize

IMPUTE_STRATEGIES = ("median", "mean", "most_frequent", "constant")

_SPARK_TYPES = {"datetime": "timestamp_ntz", "integer": "bigint", "float": "double"}


def deduplicate(
    df: DataFrame, subset: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row by ``order`` per ``subset`` key, with the key's row count in ``copies``. Nulls are equal."""
    return first_per_key(df, subset, order, copies=F.count("*"))


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    require_columns(df, columns)
    return nan_to_null(df).filter(all_of(named(name).isNotNull() for name in columns))


def find_sparse_columns(df: DataFrame, max_null_ratio: float = 0.5) -> list[str]:
    """Return the columns whose fraction of null or NaN values exceeds ``max_null_ratio``."""
    n_rows, *non_null_counts = (
        nan_to_null(df)
        .agg(F.count("*"), *[F.count(quoted(name)) for name in df.columns])
        .first()
    )
    return [
        name
        for name, count in zip(df.columns, non_null_counts)
        if n_rows - count > max_null_ratio * n_rows
    ]


def _compute_modes(
    df: DataFrame, columns: Sequence[str], as_type: str
) -> dict[str, Any]:
    """Return the mode of each column, breaking ties by the smallest value."""
    counts = count_values(
        unpivot_columns(df, columns, as_type=as_type), ["column_name"]
    )
    return dict(
        counts.groupBy("column_name")
        .agg(F.min(F.struct(-F.col("n"), "value"))["value"])
        .collect()
    )


def compute_fill_values(
    df: DataFrame, columns: Sequence[str], strategy: str
) -> dict[str, float | None]:
    """Compute the fill value for each numeric column using one of ``IMPUTE_STRATEGIES``."""
    if strategy == "median":
        return {
            name: median
            for name, (median,) in column_quantiles(df, columns, [0.5]).items()
        }
    if strategy == "mean":
        return {
            name: moments.mean
            for name, moments in compute_column_moments(df, columns).items()
        }
    if strategy == "most_frequent":
        return dict.fromkeys(columns) | _compute_modes(df, columns, "double")
    if strategy == "constant":
        return dict.fromkeys(columns, 0.0)
    raise ValueError(f"Unknown strategy '{strategy}'; choose from {IMPUTE_STRATEGIES}")


def impute_numeric(
    df: DataFrame, strategy: str = "median", columns: Sequence[str] | None = None
) -> DataFrame:
    """Impute missing values in numeric columns and cast them to double. Identifier columns are skipped by default."""
    fill_values = compute_fill_values(
        df, measure_columns(df) if columns is None else columns, strategy
    )
    return nan_to_null(df).withColumns(
        {
            name: F.coalesce(named(name).cast("double"), number(value))
            for name, value in fill_values.items()
        }
    )


def impute_text(df: DataFrame) -> DataFrame:
    """Impute nulls in each string column with its mode, or with ``unknown`` if the column is entirely null."""
    columns = text_columns(df)
    modes = _compute_modes(df, columns, "string")
    return df.withColumns(
        {
            name: F.coalesce(named(name), F.lit(modes.get(name, "unknown")))
            for name in columns
        }
    )


def infer_and_cast_types(df: DataFrame) -> DataFrame:
    """Cast string columns that hold only dates or only numbers. Integer columns that overflow bigint stay strings."""
    value = F.col("value")
    fits_bigint = F.count(value.try_cast("bigint")) == F.count(value)
    long_df = unpivot_columns(df, text_columns(df), as_type="string")
    inferred_types = long_df.groupBy("column_name").agg(
        infer_common_type(value), fits_bigint
    )
    return df.withColumns(
        {
            name: named(name).try_cast(_SPARK_TYPES[type_name])
            for name, type_name, in_bigint_range in inferred_types.collect()
            if type_name in _SPARK_TYPES and (in_bigint_range or type_name != "integer")
        }
    )


def drop_outliers_iqr(
    df: DataFrame, threshold: float = 1.5, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the rows that are within ``threshold`` interquartile ranges of the quartiles in every column.

    All bounds are computed on the unfiltered input. Rows with a null in any checked column are dropped.
    """
    columns = measure_columns(df) if columns is None else columns
    conditions = []
    for name, quartiles in column_quantiles(df, columns, [0.25, 0.75]).items():
        q1, q3 = map(number, quartiles)
        margin = threshold * (q3 - q1) + ZERO_TOLERANCE
        conditions.append(named(name).between(q1 - margin, q3 + margin))
    return nan_to_null(df).filter(all_of(conditions))


def drop_outliers_zscore(
    df: DataFrame, threshold: float = 1.5, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the rows whose absolute z-score is below ``threshold`` in every column.

    Rows with a null in any checked column are dropped. Constant columns are only checked for nulls.
    """
    moments = compute_column_moments(
        df, measure_columns(df) if columns is None else columns
    )
    return nan_to_null(df).filter(
        all_of(
            (
                F.abs(stats.zscore(named(name))) < threshold
                if stats.sample_std
                else named(name).isNotNull()
            )
            for name, stats in moments.items()
        )
    )


def flag_outliers(
    df: DataFrame, columns: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Add ``<column>_anomaly`` flags for absolute z-scores above ``threshold``, and a ``total_anomaly_flags`` count."""
    moments = compute_column_moments(df, present(df, columns))
    flags = {
        f"{name}_anomaly": holds(F.abs(stats.zscore(named(name))) > threshold)
        for name, stats in moments.items()
    }
    flag_count = sum_of(named(name).cast("int") for name in flags)
    return (
        nan_to_null(df).withColumns(flags).withColumn("total_anomaly_flags", flag_count)
    )


@dataclass(frozen=True)
class CleaningResult:
    """A cleaned DataFrame and the names of the sparse columns that were dropped."""

    table: DataFrame
    dropped_columns: list[str]


def clean(
    df: DataFrame, strategy: str = "median", retype: bool = True
) -> CleaningResult:
    """Deduplicate, drop sparse columns, impute missing values, optionally cast types, and drop IQR outliers."""
    deduped_df, _ = materialize(nan_to_null(df).distinct())
    sparse_columns = find_sparse_columns(deduped_df)
    imputed_df = impute_text(impute_numeric(deduped_df.drop(*sparse_columns), strategy))
    return CleaningResult(
        drop_outliers_iqr(infer_and_cast_types(imputed_df) if retype else imputed_df),
        sparse_columns,
    )
