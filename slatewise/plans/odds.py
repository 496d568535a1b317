"""Jobs that extract prices, scores and bookmaker efficiency from the odds feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slatewise.operators import bookmakers
from slatewise.operators.features.markets import add_market_features
from slatewise.sources.feeds import odds
from slatewise.sources.feeds.payloads import latest
from slatewise.sources.tables import read_payloads, read_table


def feed_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    sport: str | None = None,
    markets: str | Sequence[str] | None = None
) -> DataFrame:
    """Flatten the odds feed to one row per poll, event, bookmaker, market and outcome."""
    outcomes = odds.outcomes(read_payloads(spark, data_dir, "odds"), sport, markets)
    return outcomes.drop("record_no", "bookmaker_no", "market_no", "outcome_no")


def feed_scores(
    spark: SparkSession, data_dir: str, *, sport: str | None = None
) -> DataFrame:
    """Return one row per poll and event, with each score matched to the home or away team by name."""
    return odds.scores(read_payloads(spark, data_dir, "odds"), sport).drop("fetched_at")


def odds_feed_closing_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the opening and closing prices quoted before each event, with line movement and closing-line value."""
    quotes = odds.quotes(read_payloads(spark, data_dir, "odds"), before_start=True)
    prices = bookmakers.get_opening_and_closing_quotes(
        quotes, odds.QUOTE_KEY, odds.QUOTE_ORDER
    )
    features = ("line_movement", "implied_probability", "clv", "beat_closing_line")
    return add_market_features(prices).select(*prices.columns, *features)


def bookmaker_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bookmaker's efficiency by settling its closing moneyline prices against the final scores."""
    payloads = read_table(spark, data_dir, "feed_payloads")
    quotes = odds.quotes(payloads, "h2h", before_start=True)
    prices = bookmakers.get_opening_and_closing_quotes(
        quotes, odds.QUOTE_KEY, odds.QUOTE_ORDER
    )
    return bookmakers.compute_bookmaker_efficiency(
        prices, bookmakers.get_team_results(latest(odds.scores(payloads), ["event_id"]))
    )
