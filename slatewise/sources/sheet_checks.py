"""Validate uploaded sheets against a table's rules, using a single aggregation for all files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from slatewise.functions.text import parse_as
from slatewise.operators.validation import TableRules
from slatewise.sources.sheets import get_file_metadata, extract_text_records

_CELL_TYPES = {
    "integer": LongType(),
    "numeric": DoubleType(),
    "float": DoubleType(),
    "datetime": TimestampNTZType(),
}


def _failed_cell_checks(sheets: DataFrame, rules: TableRules) -> DataFrame:
    columns = list(dict.fromkeys([*rules.column_types, *rules.unique_columns]))
    typed_cols = {
        name: parse_as(F.col(name), _CELL_TYPES[type_name])
        for name, type_name in rules.column_types.items()
        if type_name in _CELL_TYPES
    }
    type_checks = [
        F.when(F.count(col) < F.count(name), f"column_type: {name}")
        for name, col in typed_cols.items()
    ]
    uniqueness_checks = [
        F.when(
            F.count_distinct(typed_cols.get(name, F.col(name))) < F.count("*"),
            f"unique: {name}",
        )
        for name in rules.unique_columns
    ]
    failed_checks = F.array(*type_checks, *uniqueness_checks).cast("array<string>")
    return (
        extract_text_records(sheets, ["file_id"], columns)
        .groupBy("file_id")
        .agg(failed_checks.alias("_failed_in_cells"))
    )


def check_sheets(sheets: DataFrame, rules: TableRules) -> DataFrame:
    """Return one row per decoded file with its error-level ``failed_checks``. An empty array means the file is valid.

    Unique columns are treated as keys, so null values also fail the uniqueness check.
    """
    required_checks = [
        F.when(~F.array_contains("header", name), f"required_columns: {name}")
        for name in rules.required_columns
    ]
    structural_checks = F.array(
        *required_checks, F.when(F.col("n_rows") < rules.min_rows, "min_rows")
    )
    failed_checks = F.when(F.col("problem").isNotNull(), F.array("problem")).otherwise(
        F.array_compact(
            F.concat(structural_checks, F.coalesce("_failed_in_cells", F.array()))
        )
    )
    joined_df = get_file_metadata(sheets).join(
        _failed_cell_checks(sheets, rules), "file_id", "left"
    )
    return joined_df.withColumn("failed_checks", failed_checks).drop(
        "problem", "header", "date_system", "_failed_in_cells"
    )
