"""Validate a table against declarative data quality rules. All rules compile into a single aggregation."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from slatewise.functions.text import named, quoted
from slatewise.operators.frames import nan_to_null, present

# Only failed checks with "error" severity make the table invalid.
SEVERITIES = {
    "required_columns": "error",
    "column_type": "error",
    "min_rows": "error",
    "unique": "error",
    "value_range": "warning",
    "null_percentage": "warning",
}
ALL_COLUMNS = "*"

_TYPE_CATEGORIES = {
    "numeric": (NumericType, BooleanType),
    "integer": IntegralType,
    "float": (DoubleType, FloatType),
    "string": StringType,
    "boolean": BooleanType,
    "datetime": (TimestampNTZType, TimestampType, DateType),
}


@dataclass(frozen=True)
class TableRules:
    """Validation rules for a table. Ranges are inclusive, and a missing column fails only ``required_columns``."""

    required_columns: Sequence[str] = ()
    column_types: Mapping[str, str] = field(default_factory=dict)
    value_ranges: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    unique_columns: Sequence[str] = ()
    min_rows: int = 0
    max_null_percentage: float = 100


# Default rules for the three staff-maintained tables.
PRESET_RULES = {
    "players": TableRules(
        required_columns=("player_id", "name", "team", "position", "fantasy_points"),
        column_types={
            "player_id": "integer",
            "fantasy_points": "numeric",
            "salary": "numeric",
        },
        unique_columns=("player_id",),
        min_rows=10,
        max_null_percentage=20,
    ),
    "user_profiles": TableRules(
        required_columns=("user_id", "username", "total_entries", "win_rate"),
        column_types={"user_id": "integer", "win_rate": "numeric"},
        value_ranges={"win_rate": (0, 1)},
        unique_columns=("user_id",),
        min_rows=10,
    ),
    "contests": TableRules(
        required_columns=("contest_id", "contest_type", "entry_fee", "prize_pool"),
        column_types={
            "contest_id": "integer",
            "entry_fee": "numeric",
            "prize_pool": "numeric",
        },
        value_ranges={"entry_fee": (0, inf), "prize_pool": (0, inf)},
        unique_columns=("contest_id",),
        min_rows=10,
    ),
}


def _build_checks(
    df: DataFrame, rules: TableRules
) -> Iterator[tuple[str, str, Column, Column]]:
    """Yield the check name, column name, observed value and pass condition of each check."""
    n_rows = F.count("*")
    n_missing = F.lit(len(set(rules.required_columns) - set(df.columns)))
    yield "required_columns", ALL_COLUMNS, n_missing, n_missing == 0
    yield "min_rows", ALL_COLUMNS, n_rows, n_rows >= rules.min_rows
    for name in present(df, rules.column_types):
        type_matches = isinstance(
            df.schema[name].dataType,
            _TYPE_CATEGORIES.get(rules.column_types[name], DataType),
        )
        yield "column_type", name, F.lit(None), F.lit(type_matches)
    for name in rules.unique_columns:
        n_duplicates = (
            n_rows - F.count_distinct(F.struct(named(name)))
            if name in df.columns
            else F.lit(0)
        )
        yield "unique", name, n_duplicates, n_duplicates == 0
    for name in present(df, rules.value_ranges):
        n_out_of_range = F.count_if(
            ~named(name).try_cast("double").between(*rules.value_ranges[name])
        )
        yield "value_range", name, n_out_of_range, n_out_of_range == 0
    for name in df.columns:
        null_percentage = F.expr(
            f"100 * count_if({quoted(name)} is null) / greatest(count(*), 1)"
        )
        yield "null_percentage", name, null_percentage, null_percentage <= rules.max_null_percentage


def validate(df: DataFrame, rules: TableRules) -> DataFrame:
    """Return one row per check with the observed value, whether it passed, and the table-level ``is_valid`` flag."""
    check_names, columns, observed, passed = map(list, zip(*_build_checks(df, rules)))
    results = F.arrays_zip(
        F.lit(check_names).alias("check_name"),
        F.lit(columns).alias("column_name"),
        F.lit([SEVERITIES[name] for name in check_names]).alias("severity"),
        F.array(observed).cast("array<double>").alias("observed"),
        F.array(passed).alias("passed"),
    )
    is_valid = F.forall(
        "checks", lambda check: check["passed"] | (check["severity"] != "error")
    )
    return (
        nan_to_null(df)
        .agg(results.alias("checks"))
        .select(F.inline("checks"), is_valid.alias("is_valid"))
    )


def issues(checks_df: DataFrame) -> DataFrame:
    """Return the failed checks."""
    return checks_df.filter(~F.col("passed")).drop("passed", "is_valid")


def summarize_checks(checks_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the validation status, the counts of passed and failed checks, and a one-line summary message."""
    counts_df = checks_df.groupBy(*by).agg(
        F.bool_and("is_valid").alias("is_valid"),
        F.count_if("passed").alias("checks_passed"),
        F.count_if(~F.col("passed")).alias("checks_failed"),
    )
    status = F.when(F.col("is_valid"), "PASSED").otherwise("FAILED")
    message = F.format_string(
        "Validation %s: %d passed, %d failed", status, "checks_passed", "checks_failed"
    )
    return counts_df.withColumn("summary", message)
