"""Parsers for the basketball feed: teams, players, games, box scores and season averages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slatewise.operators.frames import apply_filters
from slatewise.sources.feeds.payloads import (
    ARRIVAL_ORDER,
    contains_text,
    latest,
    records,
)
from slatewise.sources.feeds.schemas import BOX_SCORE_STATS_SCHEMA


def _get_latest_records(payloads: DataFrame, endpoint: str, *keys: str) -> DataFrame:
    return latest(records(payloads, "basketball", endpoint), keys)


def teams(payloads: DataFrame) -> DataFrame:
    """Return the latest record for each team."""
    return _get_latest_records(payloads, "teams", "id")


def season_averages(
    payloads: DataFrame,
    season: int | None = None,
    player_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the latest provider-reported averages for each player and season."""
    return apply_filters(
        _get_latest_records(payloads, "season_averages", "player_id", "season"),
        season=season,
        player_id=player_ids,
    )


def players(payloads: DataFrame, search: str | None = None) -> DataFrame:
    """Return the latest record per player with ``team`` flattened, optionally filtered to names containing ``search``."""
    players_df = _get_latest_records(payloads, "players", "id")
    if search:
        players_df = players_df.filter(
            contains_text(F.concat_ws(" ", "first_name", "last_name"), search)
        )
    team_cols = {
        "team_name": F.col("team.full_name"),
        "team_abbreviation": F.col("team.abbreviation"),
        "conference": F.col("team.conference"),
        "division": F.col("team.division"),
    }
    return (
        players_df.withColumns(team_cols)
        .drop("team")
        .withColumnRenamed("id", "player_id")
    )


def games(
    payloads: DataFrame,
    dates: Sequence[str] | None = None,
    seasons: Sequence[int] | None = None,
    team_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the latest record for each game: its result if available, otherwise its schedule."""
    games_df = apply_filters(
        _get_latest_records(payloads, "games", "id"), date=dates, season=seasons
    )
    if team_ids is not None:
        games_df = games_df.filter(
            F.col("home_team.id").isin(*team_ids)
            | F.col("visitor_team.id").isin(*team_ids)
        )
    return games_df.select(
        F.col("id").alias("game_id"),
        "date",
        "season",
        "status",
        "period",
        "time",
        F.col("home_team.full_name").alias("home_team"),
        F.col("home_team_score").alias("home_score"),
        F.col("visitor_team.full_name").alias("visitor_team"),
        F.col("visitor_team_score").alias("visitor_score"),
        "postseason",
    )


def get_box_scores(
    payloads: DataFrame,
    player_ids: Sequence[int] | None = None,
    game_ids: Sequence[int] | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Return the latest box score for each player and game.

    Records whose ``game`` is a bare ID have no season, so they never match a ``seasons`` filter.
    """
    first_name, last_name = (
        F.coalesce(f"player.{field}", F.lit(""))
        for field in ("first_name", "last_name")
    )
    stats_df = records(payloads, "basketball", "stats").select(
        *ARRIVAL_ORDER,
        F.col("player.id").alias("player_id"),
        F.coalesce(F.get_json_object("game", "$.id"), "game")
        .try_cast("bigint")
        .alias("game_id"),
        F.get_json_object("game", "$.season").try_cast("int").alias("season"),
        F.concat_ws(" ", first_name, last_name).alias("player_name"),
        F.col("team.full_name").alias("team"),
        F.col("min").alias("minutes"),
        *StructType.fromDDL(BOX_SCORE_STATS_SCHEMA).names,
    )
    latest_df = latest(stats_df, ["player_id", "game_id"])
    return apply_filters(
        latest_df, player_id=player_ids, game_id=game_ids, season=seasons
    ).drop("season")
