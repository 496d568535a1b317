from datetime import datetime

import pytest

from slatewise.operators import cleaning, validation
from slatewise.plans import quality
from slatewise.sources.versions import read_published, read_report
from tests.support import assert_same_rows

NAN = float("nan")


@pytest.mark.parametrize(
    "strategy, fill",
    [("median", 2.0), ("mean", 3.0), ("most_frequent", 1.0), ("constant", 0.0)],
)
def test_impute_numeric_fills_nulls_and_nans(table, strategy, fill):
    df = table("row_id int, x double", enumerate([1, 1, 2, 2, 9, None, NAN]))
    imputed_df = cleaning.impute_numeric(df, strategy)
    assert_same_rows(imputed_df, enumerate([1, 1, 2, 2, 9, fill, fill]))
    assert dict(imputed_df.dtypes)["row_id"] == "int"


def test_impute_numeric_rejects_unknown_strategy(table):
    with pytest.raises(ValueError, match="nearest"):
        cleaning.impute_numeric(table("x double", []), "nearest")


def test_impute_text_uses_mode_and_breaks_ties_by_sort_order(table):
    df = table("a string, b string", [("x", None), ("X", None), (None, None)])
    assert_same_rows(
        cleaning.impute_text(df), [("x", "unknown"), ("X", "unknown"), ("X", "unknown")]
    )


def test_column_with_exactly_half_missing_is_not_sparse(table):
    assert cleaning.find_sparse_columns(
        table("a double, b double", [(1, None), (None, NAN)])
    ) == ["b"]


def test_string_column_is_cast_only_if_all_values_parse(table):
    rows = [("2024-01-02", "2024", "1.5", "1", "9" * 25), (None, "7", "2", "one", "1")]
    typed_df = cleaning.infer_and_cast_types(
        table("a string, b string, c string, d string, e string", rows)
    )
    assert [data_type for _, data_type in typed_df.dtypes] == [
        "timestamp_ntz",
        "bigint",
        "double",
        "string",
        "string",
    ]
    assert typed_df.first()[:3] == (datetime(2024, 1, 2), 2024, 1.5)


@pytest.mark.parametrize(
    "drop", [cleaning.drop_outliers_iqr, cleaning.drop_outliers_zscore]
)
def test_drops_outliers_and_nulls_but_ignores_constant_columns(table, drop):
    df = table("x double, same double", [(x, 0.1) for x in (1, 2, 3, 4, 5, 500, None)])
    assert_same_rows(drop(df), [(x, 0.1) for x in range(1, 6)])


def test_clean_handles_empty_input(table):
    assert cleaning.clean(table("x double, name string", [])).table.count() == 0


def test_clean_players_writes_table_and_report(spark, tiny_dir, tmp_path):
    n_rows = quality.clean_players(spark, tiny_dir, output_dir=str(tmp_path)).count()
    report = read_report(spark, f"{tmp_path}/clean_players_report")
    assert (
        "injury_status"
        not in read_published(spark, f"{tmp_path}/clean_players").columns
    )
    assert (
        report["initial_columns"],
        report["final_columns"],
        report["final_rows"],
    ) == (16, 15, n_rows)
    assert report["rows_removed"] == report["initial_rows"] - n_rows > 0


def test_errors_fail_validation(table):
    column_types = {"id": "string", "absent": "float"}
    rules = validation.TableRules(
        ["id", "absent"], column_types, unique_columns=["id"], min_rows=4
    )
    checks = validation.validate(table("id int", [(None,), (None,), (1,)]), rules)
    expected = [
        ("required_columns", 1.0),
        ("column_type", None),
        ("unique", 1.0),
        ("min_rows", 3.0),
    ]
    assert_same_rows(
        validation.issues(checks).select("check_name", "observed"), expected
    )
    assert_same_rows(
        validation.summarize_checks(checks),
        [(False, 1, 4, "Validation FAILED: 1 passed, 4 failed")],
    )


def test_warnings_do_not_fail_validation(table):
    rules = validation.TableRules(
        column_types={"x": "anything"},
        value_ranges={"x": (0, 1)},
        unique_columns=["absent"],
        max_null_percentage=20,
    )
    checks = validation.validate(
        table("x double", [(1.0,), (1.5,), (-2.0,), (NAN,)]), rules
    )
    issues = validation.issues(checks).select("check_name", "observed")
    assert_same_rows(issues, [("value_range", 2.0), ("null_percentage", 25.0)])
    assert validation.summarize_checks(checks).first().is_valid
