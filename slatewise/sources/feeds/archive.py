"""Archive raw feed records so that fields missing from the declared schemas are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.text import (
    JSON_VALUE_TYPES,
    parse_strict_json,
    tag_json_scalars,
    get_tagged_json_type,
)
from slatewise.operators.frames import apply_filters
from slatewise.operators.keyed import distinct_rows
from slatewise.sources.feeds.payloads import extract_untyped_records, with_reject_reason
from slatewise.sources.feeds.race import resolve_session
from slatewise.sources.versions import append_new_rows, read_appended

_SOURCE_KEYS = ["feed", "endpoint"]

# Endpoints whose records are usable as is, without flattening.
_PASS_THROUGH_FILTER = (
    "feed = 'race' or feed = 'basketball' and endpoint in ('teams', 'season_averages') "
    "or feed = 'odds' and endpoint = 'sports'"
)


class RecordArchive:
    """Stores each polled record from the pass-through endpoints as JSON, with its source payload and position in it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def add(self, payloads: DataFrame) -> None:
        """Append the JSON object records from valid responses. Payloads that are already archived are skipped."""
        validated_df = with_reject_reason(
            distinct_rows(payloads.filter(_PASS_THROUGH_FILTER), "payload_id"),
            check_form=True,
        )
        objects_df = extract_untyped_records(
            validated_df.filter(F.isnull("reason"))
        ).filter(F.col("record").startswith("{"))
        session_key = F.when(
            F.col("feed") == "race",
            parse_strict_json(F.col("record"), "session_key bigint")["session_key"],
        )
        # Sort for data skipping, so reads filtered by endpoint or session skip most of each file.
        sorted_df = objects_df.withColumn(
            "session_key", session_key
        ).sortWithinPartitions(*_SOURCE_KEYS, "session_key")
        append_new_rows(sorted_df, self.path, "payload_id")

    def records(
        self,
        feed: str | None = None,
        endpoint: str | None = None,
        session_key: int | str | None = None,
    ) -> DataFrame:
        """Read archived records, optionally filtered by feed, endpoint and session (``"latest"`` is the highest key)."""
        archived_df = read_appended(self.spark, self.path)
        if archived_df is None:
            raise FileNotFoundError(f"There is no record archive at {self.path}")
        return apply_filters(
            archived_df,
            feed=feed,
            endpoint=endpoint,
            session_key=resolve_session(session_key, archived_df),
        )


def profile_record_fields(records: DataFrame) -> DataFrame:
    """Profile each top-level ``field`` per endpoint: missing count, counts by JSON type, and first and last seen times.

    If a record contains duplicate keys, the last value is used.
    """
    entries = F.map_entries(
        parse_strict_json(tag_json_scalars(F.col("record")), "map<string, string>")
    )
    parsed_df = records.select(
        *_SOURCE_KEYS,
        "fetched_at",
        F.explode(F.array(F.reverse(entries))).alias("entries"),
    )
    deduped_entries = F.filter(
        "entries",
        lambda entry, i: F.array_position("entries.key", entry["key"]) == i + 1,
    )
    json_type = get_tagged_json_type(F.col("value"))
    field_stats = (
        parsed_df.select(*_SOURCE_KEYS, "fetched_at", F.inline(deduped_entries))
        .groupBy(*_SOURCE_KEYS, F.substr("key", F.lit(2)).alias("field"))
        .agg(
            F.count("*").alias("n_present"),
            *[
                F.count_if(json_type == name).alias(f"n_{name}")
                for name in JSON_VALUE_TYPES
            ],
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    stats_with_totals = field_stats.join(
        records.groupBy(_SOURCE_KEYS).agg(F.count("*").alias("n_records")), _SOURCE_KEYS
    )
    n_absent = (F.col("n_records") - F.col("n_present")).alias("n_absent")
    return stats_with_totals.select(
        *_SOURCE_KEYS, "field", "n_records", n_absent, *field_stats.columns[4:]
    )
