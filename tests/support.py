"""Helpers shared by the tests."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slatewise.sources.tables import RAW_TABLES

# Lower the size thresholds so a few hundred rows exercise the code paths meant for billions.
LOW_THRESHOLD_CONF = {
    "spark.slatewise.smallInputBytes": -1,
    "spark.slatewise.pieceRows": 48,
    "spark.slatewise.broadcastRows": 0,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, including adaptive query execution changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in RAW_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def _to_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return list(map(tuple, rows))


def _sort_rows(rows: list[tuple], float_indices: set[int]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return exact_values, [
            (value is None, value or 0)
            for i, value in enumerate(row)
            if i in float_indices
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-11)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables or lists of rows are equal, ignoring row order and floating-point rounding error."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert list(zip(actual.schema.names, actual.schema.types)) == list(
            zip(expected.schema.names, expected.schema.types)
        ), f"{actual.schema}\n!=\n{expected.schema}"
    actual, expected = _to_tuples(actual), _to_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows where {len(expected)} were expected: {actual[:5]}"
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        _sort_rows(actual, float_indices), _sort_rows(expected, float_indices)
    ):
        mismatches = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        ]
        assert not mismatches, f"{mismatches} in {actual_row}"
