import shutil
from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from slatewise.plans import dashboards, features, load_sql_definitions, uploads
from slatewise.sources.exports import export_table, load_export
from slatewise.sources.feature_store import FeatureStore
from slatewise.sources.tables import read_table
from tests.support import assert_same_rows, run_sql

# Synthetic strings that exercise quoting and escaping in delimited formats.
EDGE_CASE_TEXTS = [
    "a,b",
    "a\tb",
    '"',
    'say "hi"',
    " pad ",
    "1\n2",
    "1\r\n2",
    "cr\r",
    "\\",
    '\\"',
    "#x",
    "null",
    "é😀",
]


@pytest.mark.parametrize("file_format", ["csv", "tsv", "json"])
def test_export_round_trips_and_overwrites_previous_export(
    spark, table, tmp_path, file_format
):
    schema = "text string, n bigint, x double, at timestamp_ntz, last string"
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    rows = [
        (text, 2**62 + n, 0.1 + n * 1e-15, timestamp, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    export_table(table(schema, rows[:1]), str(tmp_path), file_format)
    export_table(
        table(schema, [*rows, ("", 0, float("nan"), None, None)]),
        str(tmp_path),
        file_format,
    )
    expected_null_row = ("" if file_format == "json" else None, 0, None, None, None)
    assert set(map(tuple, load_export(spark, str(tmp_path)).collect())) == {
        *rows,
        expected_null_row,
    }


def test_raw_tables_round_trip_through_exports(spark, rough_dir, tmp_path):
    entries_df = read_table(spark, rough_dir, "user_entries")
    assert_same_rows(
        uploads.export_entries_csv(spark, rough_dir).drop("file_format"),
        entries_df.union(entries_df),
    )
    profiles_df = uploads.export_profiles_json(
        spark, rough_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(profiles_df, read_table(spark, rough_dir, "user_profiles"))
    assert '"win_rate":null' in "".join(
        path.read_text() for path in tmp_path.rglob("part-*.json")
    )


def test_feature_store_loads_any_saved_version(spark, tmp_path):
    first_version, second_version = (
        FeatureStore(spark, str(tmp_path)).save("ids", spark.range(n), f"{n} ids")
        for n in (2, 3)
    )
    store = FeatureStore(spark, str(tmp_path))
    assert (store.load("ids").count(), store.load("ids", first_version).count()) == (
        3,
        2,
    )
    catalog_df = store.catalog().select(
        "name", "version", "columns", "n_rows", "description"
    )
    assert_same_rows(catalog_df, [("ids", second_version, ["id"], 3, "3 ids")])
    with pytest.raises(KeyError, match="v0"):
        store.load("ids", "v0")
    with pytest.raises(ValueError, match="cannot name"):
        store.load("../ids")


def test_failed_save_preserves_previous_version(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.save("ids", spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        store.save(
            "ids", spark.range(5).withColumn("x", F.raise_error("stopped").cast("int"))
        )
    assert store.load("ids").count() == 2


def test_delete_unpublishes_all_versions_and_removes_only_current_run_files(
    spark, tmp_path
):
    FeatureStore(spark, f"{tmp_path}/elsewhere").save("ids", spark.range(1))
    # Copy the store to simulate files written by a previous run.
    path = shutil.copytree(f"{tmp_path}/elsewhere", f"{tmp_path}/store")
    FeatureStore(spark, path).save("ids", spark.range(2))
    store = FeatureStore(spark, path)
    previous_run_path, current_run_path = (
        entry["location"] for entry in store.history("ids")
    )
    assert store.delete("unknown") == []
    assert store.delete("ids") == [previous_run_path]
    assert not Path(current_run_path).exists() and store.catalog().count() == 0
    with pytest.raises(KeyError, match="ids"):
        store.load("ids")
    store.save("ids", spark.range(3))
    assert len(store.history("ids")) == 1


def test_published_feature_sets_match_equivalent_sql(spark, rough_dir):
    check_columns = {
        "player_features": "points_per_dollar",
        "user_features": "avg_score",
        "market_features": "implied_probability",
    }
    sql_results = {
        name: run_sql(load_sql_definitions()[name], rough_dir).to_pandas()
        for name in check_columns
    }
    catalog_df = features.feature_store_publish(spark, rough_dir).where(
        "version != '' and checksum != ''"
    )
    expected = [
        (name, len(pdf), pdf[check_columns[name]].mean())
        for name, pdf in sql_results.items()
    ]
    assert_same_rows(catalog_df.select("name", "n_rows", "check_mean"), expected)


def test_raw_table_can_be_read_from_csv(spark, tiny_dir, tmp_path):
    profiles = pd.read_parquet(f"{tiny_dir}/user_profiles.parquet")
    profiles.iloc[:, ::-1].drop(columns="username").to_csv(
        tmp_path / "user_profiles.csv", index=False
    )
    assert_same_rows(
        dashboards.risk_dashboard(spark, str(tmp_path)),
        dashboards.risk_dashboard(spark, tiny_dir),
    )
