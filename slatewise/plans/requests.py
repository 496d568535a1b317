"""Jobs that process logged API requests that do not require a trained model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators.features.markets import evaluate_bets, compute_ev_sensitivity
from slatewise.operators.keyed import lookup
from slatewise.sources.requests import (
    filter_valid_requests,
    parse_market_requests,
    parse_player_lookups,
    refused,
)
from slatewise.sources.tables import read_deduplicated, read_table
from slatewise.sources.versions import publish
from slatewise.workspace import output_folder, reusable


def _read_market_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_market_requests(read_table(spark, data_dir, "api_requests")).distinct()


def evaluate_market_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recommend bet or pass for each quoted bet, and quarantine invalid requests with their rejection reason."""
    bets = reusable(_read_market_requests(spark, data_dir))
    publish(
        refused(bets), f"{output_folder(spark, output_dir)}/refused_market_requests"
    )
    return evaluate_bets(
        filter_valid_requests(bets).drop("route", "received_at"),
        "odds",
        "estimated_probability",
    )


def market_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of each quoted bet's expected value to errors in its estimated probability."""
    sensitivity_df = compute_ev_sensitivity(
        filter_valid_requests(_read_market_requests(spark, data_dir)),
        "odds",
        "estimated_probability",
    )
    return sensitivity_df.select(
        "request_id", "point_no", "probability", "expected_value"
    )


def player_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join player lookup requests to the players table, distinguishing unknown IDs from malformed ones."""
    player_columns = ("name", "team", "position", "fantasy_points", "salary")
    players = read_deduplicated(spark, data_dir, "players", *player_columns).withColumn(
        "is_known", F.lit(True)
    )
    requests = parse_player_lookups(
        read_table(spark, data_dir, "api_requests")
    ).distinct()
    outcome = (
        F.when(F.col("is_known"), "found")
        .when(F.col("player_id").isNull(), "invalid")
        .otherwise("not_found")
    )
    return lookup(requests, players, ["player_id"]).select(
        "request_id", "player_id", outcome.alias("outcome"), *player_columns
    )
