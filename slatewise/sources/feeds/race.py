"""Parsers for the motor-racing feed: meetings, sessions, drivers, laps and telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.text import parse_decimal
from slatewise.operators.frames import apply_filters, union_all
from slatewise.sources.feeds.payloads import latest, records, materialize_responses
from slatewise.workspace import reusable

# Deduplication keys for endpoints whose records may be updated by later polls.
RECORD_KEYS = {
    "meetings": ("meeting_key",),
    "sessions": ("session_key",),
    "drivers": ("session_key", "driver_number"),
    "laps": ("session_key", "driver_number", "lap_number"),
    "position": ("session_key", "driver_number", "date"),
    "stints": ("session_key", "driver_number", "stint_number"),
    "weather": ("session_key", "date"),
}

# Maps each table in a session bundle to its source endpoint.
BUNDLE_ENDPOINTS = {
    "drivers": "drivers",
    "laps": "laps",
    "positions": "position",
    "stints": "stints",
    "weather": "weather",
}

CAR_TELEMETRY_ENDPOINTS = ("position", "pit", "stints", "intervals")
TRACK_TELEMETRY_ENDPOINTS = ("weather", "race_control")


def resolve_session(
    session_key: int | str | None, *tables: DataFrame
) -> list[int] | None:
    """Convert ``session_key`` to a filter value for ``apply_filters``. ``"latest"`` is the maximum key in ``tables``."""
    if session_key == "latest":
        max_key = (
            union_all(df.select("session_key") for df in tables)
            .agg(F.max("session_key"))
            .first()[0]
        )
        return [] if max_key is None else [max_key]
    return None if session_key is None else [int(session_key)]


def filter_by_session(df: DataFrame, session_key: int | str | None) -> DataFrame:
    """Filter to one session, given its key or ``"latest"``. ``None`` keeps all sessions."""
    return apply_filters(df, session_key=resolve_session(session_key, df))


def get_latest_records(payloads: DataFrame, endpoint: str, **filters) -> DataFrame:
    """Return the latest record per key for an endpoint in ``RECORD_KEYS``, optionally filtered on any column."""
    latest_df = latest(records(payloads, "race", endpoint), RECORD_KEYS[endpoint])
    if endpoint == "laps":
        latest_df = latest_df.withColumn(
            "lap_duration", parse_decimal(F.col("lap_duration"))
        )
    return apply_filters(latest_df, **filters)


def get_calendar(payloads: DataFrame, year: int) -> DataFrame:
    """Return the meetings for ``year``, falling back to the previous year if none have been announced."""
    meetings_df = reusable(
        get_latest_records(payloads, "meetings", year=[year - 1, year])
    )
    return meetings_df.filter(
        F.col("year") == meetings_df.select(F.max("year")).scalar()
    )


def parse_telemetry_feed(payloads: DataFrame, endpoint: str) -> DataFrame:
    """Return the records from all polls of a telemetry endpoint.

    The gap to the leader is split into ``gap_to_leader`` (seconds) and ``gap_text`` (strings such as ``+1 LAP``).
    """
    records_df = records(payloads, "race", endpoint)
    if endpoint != "intervals":
        return records_df
    gap = F.col("gap_to_leader")
    gap_text = F.when(F.to_json(gap).startswith('"'), gap.try_cast("string"))
    intervals_df = records_df.withColumns(
        {"gap_to_leader": parse_decimal(F.to_json(gap)), "gap_text": gap_text}
    )
    return intervals_df.withColumnRenamed("interval", "gap_to_next")


def get_telemetry(
    payloads: DataFrame,
    session_key: int | str | None = None,
    driver_number: int | None = None,
) -> DataFrame:
    """Union all six telemetry feeds. Weather and race control apply to all cars, so they ignore ``driver_number``."""
    payloads = materialize_responses(
        payloads, *CAR_TELEMETRY_ENDPOINTS, *TRACK_TELEMETRY_ENDPOINTS
    )

    def parse_endpoint(endpoint: str) -> DataFrame:
        driver_filter = driver_number if endpoint in CAR_TELEMETRY_ENDPOINTS else None
        telemetry_df = apply_filters(
            parse_telemetry_feed(payloads, endpoint), driver_number=driver_filter
        )
        data_cols = telemetry_df.drop("payload_id", "fetched_at", "record_no").columns
        return telemetry_df.select(
            "payload_id", "record_no", F.lit(endpoint).alias("endpoint"), *data_cols
        )

    return filter_by_session(
        union_all(
            map(parse_endpoint, CAR_TELEMETRY_ENDPOINTS + TRACK_TELEMETRY_ENDPOINTS)
        ),
        session_key,
    )


def get_session_bundle(
    payloads: DataFrame, session_key: int | str | None = None
) -> dict[str, DataFrame]:
    """Return the five session tables, optionally filtered to one session. ``"latest"`` is resolved across all five."""
    bundle = {
        table: get_latest_records(payloads, endpoint)
        for table, endpoint in BUNDLE_ENDPOINTS.items()
    }
    session_keys = resolve_session(session_key, *bundle.values())
    return {
        table: apply_filters(df, session_key=session_keys)
        for table, df in bundle.items()
    }
