"""Jobs that build tables from the cricket and basketball feeds, plus jobs common to all feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.fantasy import fantasy_points
from slatewise.operators.features.players import summarize_recent_form
from slatewise.operators.frames import union_all, union_with_label
from slatewise.operators.keyed import lookup
from slatewise.sources.feeds import basketball, cricket, odds
from slatewise.sources.feeds.archive import RecordArchive, profile_record_fields
from slatewise.sources.feeds.payloads import (
    get_rejected_responses,
    materialize_responses,
    with_reject_reason,
)
from slatewise.sources.tables import read_payloads, read_table
from slatewise.workspace import output_folder, reusable


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payloads without deduplicating, which saves a shuffle in jobs that keep the latest record per key."""
    return read_table(spark, data_dir, "feed_payloads")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed feed responses with the reject reason and the provider's error message."""
    return get_rejected_responses(
        with_reject_reason(_payloads(spark, data_dir))
    ).distinct()


def feed_whole_records(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Archive the full records of the pass-through feeds, and return each observed field with its value types."""
    archive = RecordArchive(spark, f"{output_folder(spark, output_dir)}/whole_records")
    archive.add(_payloads(spark, data_dir))
    return profile_record_fields(archive.records())


def feed_flat_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the latest teams, sports and season averages into one table with a string ``item_key``."""
    payloads = materialize_responses(
        _payloads(spark, data_dir), "teams", "sports", "season_averages"
    )
    dfs_by_endpoint = {
        "teams": basketball.teams(payloads)
        .select(F.col("id").cast("string").alias("item_key"), "*")
        .drop("id"),
        "sports": odds.sports(payloads).withColumnRenamed("key", "item_key"),
        "season_averages": basketball.season_averages(payloads).withColumn(
            "item_key", F.concat_ws(":", "player_id", "season")
        ),
    }
    return union_with_label(dfs_by_endpoint, "endpoint")


def feed_cricket_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every polled live or listed cricket match, with both teams and formatted scores."""
    payloads = read_payloads(spark, data_dir, "cricket")
    return union_all(
        [cricket.get_live_matches(payloads), cricket.get_listed_matches(payloads)]
    )


def feed_cricket_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current cricket series with their match counts by format."""
    return cricket.series(_payloads(spark, data_dir))


def cricket_player_search(
    spark: SparkSession, data_dir: str, *, text: str = "ar"
) -> DataFrame:
    """Return cricket players whose name contains ``text`` (case-insensitive)."""
    return cricket.search_players(_payloads(spark, data_dir), text)


def feed_cricket_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest schemaless match, scorecard and player document for each id."""
    return cricket.documents(_payloads(spark, data_dir))


def feed_basketball_players(
    spark: SparkSession, data_dir: str, *, search: str | None = None
) -> DataFrame:
    """Return the current basketball players with their team fields flattened."""
    return basketball.players(_payloads(spark, data_dir), search)


def feed_basketball_games(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Sequence[str] | None = None,
    seasons: Sequence[int] | None = None,
    team_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Return the latest record for each basketball game, so results supersede schedules."""
    return basketball.games(_payloads(spark, data_dir), dates, seasons, team_ids)


def feed_box_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    player_ids: Sequence[int] | None = None,
    game_ids: Sequence[int] | None = None,
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Return the corrected box score for each player and game, with fantasy points added."""
    box_scores = basketball.get_box_scores(
        _payloads(spark, data_dir), player_ids, game_ids, seasons
    )
    return box_scores.withColumn("fantasy_points", F.bround(fantasy_points(), 1))


def box_score_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each basketball player's recent fantasy form directly from the box-score and game responses."""
    payloads = _payloads(spark, data_dir)
    scores = basketball.get_box_scores(payloads).select(
        "player_id", "game_id", fantasy_points().alias("fantasy_points")
    )
    dated_scores = lookup(
        scores,
        basketball.games(payloads).select("game_id", "date"),
        ["game_id"],
        "inner",
    ).dropna()
    return summarize_recent_form(reusable(dated_scores), ["date", "game_id"])
