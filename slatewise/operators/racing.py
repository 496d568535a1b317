"""Per-session reports on the flattened tables of the motor-racing feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import DECIMALS
from slatewise.operators.keyed import lookup, top_per_key
from slatewise.operators.ordered import add_row_index
from slatewise.workspace import reusable


def build_entry_lists(entrants_df: DataFrame) -> DataFrame:
    """Add each entrant's team size within the session, and a flag for the latest session."""
    entrants_df = reusable(entrants_df)
    team_sizes_df = (
        entrants_df.dropna(subset="team_name")
        .groupBy("session_key", "team_name")
        .agg(F.count("*").alias("team_size"))
    )
    is_latest = (
        F.col("session_key") == entrants_df.select(F.max("session_key")).scalar()
    )
    return lookup(entrants_df, team_sizes_df, ["session_key", "team_name"]).withColumn(
        "is_latest_session", is_latest
    )


def rank_lap_pace(laps_df: DataFrame) -> DataFrame:
    """Compute each driver's timed lap count and mean lap duration, ranked fastest first within the session."""
    pace_df = (
        laps_df.dropna(subset="lap_duration")
        .groupBy("session_key", "driver_number")
        .agg(
            F.count("*").alias("laps"), F.avg("lap_duration").alias("avg_lap_duration")
        )
        .withColumn("rounded", F.round("avg_lap_duration", DECIMALS))
    )
    ranked_df = add_row_index(
        pace_df, ["session_key"], ["rounded", "driver_number"], "pace_rank"
    ).drop("rounded")
    return ranked_df.withColumn("pace_rank", (F.col("pace_rank") + 1).cast("int"))


def summarize_tyre_usage(stints_df: DataFrame) -> DataFrame:
    """Compute the count and share of stints per session and tyre compound, excluding null compounds."""
    valid_df = stints_df.dropna(subset="compound")
    usage_df = reusable(
        valid_df.groupBy("session_key", "compound").agg(F.count("*").alias("stints"))
    )
    totals_df = usage_df.groupBy("session_key").agg(F.sum("stints").alias("in_session"))
    shares_df = lookup(usage_df, totals_df, ["session_key"]).withColumn(
        "stint_share", F.col("stints") / F.col("in_session")
    )
    return shares_df.drop("in_session")


def get_recent_weather(weather_df: DataFrame, n_readings: int) -> DataFrame:
    """Return the latest ``n_readings`` for each session, ranked newest first in ``recency``."""
    recent_df = top_per_key(
        weather_df, ["session_key"], [F.desc("date")], n_readings, "recency"
    )
    return recent_df.select(
        "session_key", "recency", *weather_df.drop("session_key").columns
    )
