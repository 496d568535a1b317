"""Helpers for selecting columns by type and reshaping DataFrames so that one query plan can process many columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from slatewise.functions.numeric import all_of
from slatewise.functions.text import quoted


def _get_columns_by_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(df: DataFrame) -> list[str]:
    return _get_columns_by_type(df, NumericType)


def measure_columns(df: DataFrame) -> list[str]:
    """Return the numeric columns that are not identifiers."""
    return [name for name in numeric_columns(df) if not name.endswith("_id")]


def text_columns(df: DataFrame) -> list[str]:
    return _get_columns_by_type(df, StringType)


def datetime_columns(df: DataFrame) -> list[str]:
    return _get_columns_by_type(df, TimestampNTZType, TimestampType, DateType)


def present(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist as columns in ``df``."""
    return [name for name in names if name in df.columns]


def has_columns(df: DataFrame, *names: str) -> bool:
    return set(names) <= set(df.columns)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def apply_filters(df: DataFrame, **wanted) -> DataFrame:
    """Apply optional column filters. Each is a single value, a list of values, or ``None`` to skip the filter."""
    return df.where(
        all_of(
            (
                F.col(name).isin(list(value))
                if isinstance(value, list | tuple | set)
                else F.col(name) == value
            )
            for name, value in wanted.items()
            if value is not None
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns. Spark sorts NaN above every number and propagates it in sums."""
    float_cols = _get_columns_by_type(df, DoubleType, FloatType)
    return (
        df.withColumns(
            {name: F.expr(f"nanvl({quoted(name)}, null)") for name in float_cols}
        )
        if float_cols
        else df
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` to long format, returning the ``keep`` columns, ``column_name`` and ``value``."""
    if not columns:
        return df.select(
            *keep,
            F.lit("").alias("column_name"),
            F.lit(None).cast(as_type).alias("value"),
        ).limit(0)
    id_cols = list(map(quoted, keep))
    value_cols = list(map(quoted, columns))
    cast_df = df.selectExpr(
        *id_cols, *[f"cast({name} as {as_type}) as {name}" for name in value_cols]
    )
    return nan_to_null(cast_df.unpivot(id_cols, None, "column_name", "value"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics available to the optimizer."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
