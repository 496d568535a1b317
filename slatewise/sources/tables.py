"""Readers for the operator's raw tables, each stored in a data directory as a ``<name>.<format>`` file or folder."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from slatewise import filesystem
from slatewise.functions.text import parse_as
from slatewise.operators.frames import nan_to_null
from slatewise.operators.keyed import distinct_rows
from slatewise.sources.files import load_dataset


@dataclass(frozen=True)
class RawTable:
    """A raw table's schema, whose first column is its id, and whether the table may contain duplicate rows."""

    schema: str
    has_repeats: bool = True


RAW_TABLES = {
    "players": RawTable(
        "player_id bigint, name string, team string, position string, games_played bigint, points_avg double, "
        "assists_avg double, rebounds_avg double, steals_avg double, blocks_avg double, turnovers_avg double, "
        "fg_pct double, fantasy_points double, salary bigint, consistency_score double, injury_status string"
    ),
    "player_games": RawTable(
        "line_id bigint, player_id bigint, game_time timestamp_ntz, team string, position string, points_avg double, "
        "assists_avg double, rebounds_avg double, fantasy_points double, salary bigint"
    ),
    "contests": RawTable(
        "contest_id bigint, sport string, contest_type string, entry_fee double, prize_pool double, "
        "max_entries bigint, current_entries bigint, start_time timestamp_ntz, status string"
    ),
    "user_profiles": RawTable(
        "user_id bigint, username string, join_date timestamp_ntz, total_entries bigint, total_contests bigint, "
        "win_rate double, avg_entry_fee double, total_wagered double, total_won double, net_profit double, "
        "risk_score double, last_active timestamp_ntz, account_tier string",
        has_repeats=False,
    ),
    "user_entries": RawTable(
        "entry_id bigint, user_id bigint, contest_id bigint, lineup string, total_score double, payout double, "
        "entry_time timestamp_ntz, rank bigint"
    ),
    "market_odds": RawTable(
        "event_id bigint, sport string, market_type string, selection string, opening_line double, "
        "closing_line double, opening_odds bigint, closing_odds bigint, result bigint, timestamp timestamp_ntz"
    ),
    "feed_payloads": RawTable(
        "payload_id bigint, feed string, endpoint string, params string, fetched_at timestamp_ntz, http_status int, "
        "body string"
    ),
    "uploaded_files": RawTable(
        "file_id bigint, file_path string, landed_at timestamp_ntz, content binary",
        has_repeats=False,
    ),
    "api_requests": RawTable(
        "request_id bigint, client_host string, received_at timestamp_ntz, route string, body string"
    ),
    "model_predictions": RawTable(
        "prediction_id bigint, task string, model string, case_id bigint, scored_at timestamp_ntz, y_true double, "
        "y_pred double, y_proba array<double>",
        has_repeats=False,
    ),
    "experiment_metrics": RawTable(
        "observation_id bigint, experiment_id bigint, arm string, metric string, metric_value double, "
        "observed_at timestamp_ntz"
    ),
    "alert_log": RawTable(
        "log_id bigint, monitor_id bigint, logged_at timestamp_ntz, action string, alert_id bigint, level string, "
        "source string, message string, details string"
    ),
    "case_features": RawTable(
        "case_id bigint, task string, captured_at timestamp_ntz, games_played bigint, points_avg double, "
        "assists_avg double, rebounds_avg double, steals_avg double, blocks_avg double, turnovers_avg double, "
        "fg_pct double, salary bigint, consistency_score double, total_entries bigint, win_rate double, "
        "avg_entry_fee double, total_wagered double, total_won double, net_profit double, market_type string, "
        "opening_line double, closing_line double, opening_odds bigint, closing_odds bigint"
    ),
}

# Snapshot timestamp of the raw tables.
AS_OF = datetime(2025, 1, 1)

CORE_DATASETS = ("players", "contests", "user_entries", "market_odds", "user_profiles")


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without cleaning it. Non-Parquet input is cast to the declared schema column by column.

    If there are no multiline records, set ``spark.slatewise.oneLineRecords`` to make large text files splittable.
    """
    schema = RAW_TABLES[name].schema
    path = f"{data_dir}/{name}.parquet"
    if filesystem.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    multiline = (
        spark.conf.get("spark.slatewise.oneLineRecords", "false").lower() != "true"
    )
    raw_df = load_dataset(
        spark,
        data_dir,
        name,
        inferSchema=False,
        primitivesAsString=True,
        multiLine=multiline,
    )

    def cast_field(field: StructField) -> Column:
        text = (
            F.col(field.name) if field.name in raw_df.columns else F.lit(None)
        ).cast("string")
        if isinstance(field.dataType, ArrayType):
            return F.from_json(text, field.dataType)
        return F.coalesce(text.try_cast(field.dataType), parse_as(text, field.dataType))

    return raw_df.select(
        *[cast_field(field).alias(field.name) for field in StructType.fromDDL(schema)]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, replacing NaN with null and keeping duplicate rows."""
    return nan_to_null(read_raw(spark, data_dir, name))


def read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read a table without duplicate rows. Pass ``columns`` to select and shuffle only those columns and the id."""
    df = read_raw(spark, data_dir, name)
    df = nan_to_null(df.select(df.columns[0], *columns) if columns else df)
    return df.distinct() if RAW_TABLES[name].has_repeats else df


def read_payloads(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a feed's deduplicated payloads. Only the bodies of duplicated payloads are shuffled."""
    return distinct_rows(
        read_raw(spark, data_dir, "feed_payloads").filter(F.col("feed") == feed),
        "payload_id",
    )


def read_core_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the raw ``CORE_DATASETS`` into a dict keyed by table name."""
    return {name: read_raw(spark, data_dir, name) for name in CORE_DATASETS}


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read a Parquet table as a streaming file source."""
    if not filesystem.exists(spark, f"{data_dir}/{name}.parquet"):
        raise FileNotFoundError(f"There is no {name}.parquet in {data_dir}")
    reader = spark.readStream.schema(RAW_TABLES[name].schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The file source treats a plain path as a directory. A glob pattern also matches a single file.
    return nan_to_null(reader.parquet(f"{data_dir}/{name}.{{parquet}}"))
