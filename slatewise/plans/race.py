"""Tables and reports from the motor-racing feed. Pass ``session_key="latest"`` to select the highest session key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import racing
from slatewise.operators.frames import apply_filters, union_with_label
from slatewise.sources.feeds import race
from slatewise.sources.feeds.payloads import materialize_responses
from slatewise.sources.tables import read_payloads, read_table
from slatewise.sources.versions import publish
from slatewise.workspace import map_concurrently, output_folder, reusable


def _read_latest_records(
    spark: SparkSession, data_dir: str, endpoint: str, **filters
) -> DataFrame:
    return race.get_latest_records(
        read_table(spark, data_dir, "feed_payloads"), endpoint, **filters
    )


def feed_race_calendar(
    spark: SparkSession, data_dir: str, *, year: int = 2025
) -> DataFrame:
    """Return a season's meetings, falling back to the previous season if there are none."""
    return race.get_calendar(read_table(spark, data_dir, "feed_payloads"), year)


def feed_race_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    meeting_key: int | None = None,
    session_type: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the practice, qualifying and race sessions of each meeting."""
    return _read_latest_records(
        spark,
        data_dir,
        "sessions",
        meeting_key=meeting_key,
        session_type=session_type,
        year=year,
    )


def feed_race_drivers(
    spark: SparkSession, data_dir: str, *, session_key: int | str | None = None
) -> DataFrame:
    """Return each session's entry list, with team sizes and a flag for the latest session."""
    return race.filter_by_session(
        racing.build_entry_lists(_read_latest_records(spark, data_dir, "drivers")),
        session_key,
    )


def feed_race_laps(
    spark: SparkSession,
    data_dir: str,
    *,
    session_key: int | str | None = None,
    driver_number: int | None = None,
    lap_number: int | None = None,
) -> DataFrame:
    """Return one typed row per lap, deduplicated across overlapping polls with later corrections applied."""
    laps = race.filter_by_session(
        _read_latest_records(spark, data_dir, "laps"), session_key
    )
    return apply_filters(laps, driver_number=driver_number, lap_number=lap_number)


def feed_race_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    session_key: int | str | None = None,
    driver_number: int | None = None,
) -> DataFrame:
    """Return all polled position, pit stop, stint, interval, weather and race control records."""
    return race.get_telemetry(
        read_payloads(spark, data_dir, "race"), session_key, driver_number
    )


def race_lap_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the drivers in each session by mean lap time, fastest first."""
    return racing.rank_lap_pace(_read_latest_records(spark, data_dir, "laps"))


def race_tyre_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stints per session and tyre compound."""
    return racing.summarize_tyre_usage(_read_latest_records(spark, data_dir, "stints"))


def race_recent_weather(
    spark: SparkSession, data_dir: str, *, readings: int = 20
) -> DataFrame:
    """Return the most recent weather readings for each session, newest first."""
    return racing.get_recent_weather(
        _read_latest_records(spark, data_dir, "weather"), readings
    )


def race_session_bundle(
    spark: SparkSession,
    data_dir: str,
    *,
    session_key: int | str | None = None,
    meeting_key: int | None = None,
    session_type: str | None = None,
    year: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the five tables for the selected sessions and return each table's record count per session.

    Files are sorted by session, so single-session reads benefit from data skipping without a partition
    directory per session.
    """
    folder = output_folder(spark, output_dir)
    payloads = materialize_responses(
        read_table(spark, data_dir, "feed_payloads"),
        "sessions",
        *race.BUNDLE_ENDPOINTS.values(),
    )
    filters = {"meeting_key": meeting_key, "session_type": session_type, "year": year}
    sessions, bundle = reusable(
        apply_filters(race.get_latest_records(payloads, "sessions"), **filters)
    ), race.get_session_bundle(payloads)
    if any(value is not None for value in filters.values()):
        bundle = {
            name: table.join(sessions, "session_key", "semi")
            for name, table in bundle.items()
        }
    resolved_key = race.resolve_session(session_key, sessions, *bundle.values())
    sessions = apply_filters(sessions, session_key=resolved_key)
    bundle = {
        name: apply_filters(table, session_key=resolved_key)
        for name, table in bundle.items()
    }

    def write_table(name: str) -> DataFrame:
        key_columns = race.RECORD_KEYS[race.BUNDLE_ENDPOINTS[name]]
        sorted_df = (
            bundle[name]
            .repartitionByRange(*key_columns)
            .sortWithinPartitions(*key_columns)
        )
        return publish(sorted_df, f"{folder}/race_{name}").select("session_key")

    published_df = union_with_label(
        dict(zip(bundle, map_concurrently(spark, write_table, bundle))), "table"
    )
    counts = published_df.groupBy("session_key").agg(
        *[F.count_if(F.col("table") == name).alias(name) for name in bundle]
    )
    summary_df = sessions.join(counts, "session_key", "full").fillna(0, list(bundle))
    return summary_df.withColumnRenamed("weather", "weather_readings")
