import os
import random
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from slatewise.operators.frames import create_literal_df
from slatewise.session import build_session
from slatewise.sources.tables import RAW_TABLES
from tests.support import LOW_THRESHOLD_CONF, settings

# Per table: the non-nullable columns besides the id, and the column skewed so one value has a third of the rows.
_NON_NULL_COLUMNS = {
    "player_games": {"player_id", "game_time"},
    "feed_payloads": {"feed", "endpoint", "params", "fetched_at"},
    "uploaded_files": {"file_path", "landed_at", "content"},
    "api_requests": {"received_at", "route"},
    "model_predictions": {"task", "model", "case_id", "scored_at"},
    "experiment_metrics": {"experiment_id", "metric", "observed_at"},
    "alert_log": {"monitor_id", "logged_at", "action"},
    "case_features": {"task", "captured_at"},
}
_SKEWED_COLUMN_BY_TABLE = {
    "player_games": "player_id",
    "user_entries": "user_id",
    "user_profiles": "win_rate",
    "api_requests": "client_host",
    "experiment_metrics": "experiment_id",
    "alert_log": "monitor_id",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(local_cores=4)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory) -> str:
    """Write a dirty copy of the tiny tables, with extra nulls, NaNs, key skew, duplicates and shuffled row order."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for name, table_spec in RAW_TABLES.items():
        source = pq.read_table(f"{tiny_dir}/{name}.parquet")
        key, *value_columns = source.column_names
        rows = list({row[key]: row for row in source.to_pylist()}.values())
        for row in rows:
            if name in _SKEWED_COLUMN_BY_TABLE and rng.random() < 1 / 3:
                row[_SKEWED_COLUMN_BY_TABLE[name]] = source[
                    _SKEWED_COLUMN_BY_TABLE[name]
                ][0].as_py()
            for column in value_columns:
                if (
                    column not in _NON_NULL_COLUMNS.get(name, ())
                    and rng.random() < 0.04
                ):
                    row[column] = (
                        float("nan")
                        if isinstance(row[column], float) and rng.random() < 0.5
                        else None
                    )
        if table_spec.has_repeats:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source.schema),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)
