"""Parsers for the odds feed: sports, bookmaker prices and scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.operators.frames import apply_filters
from slatewise.sources.feeds.payloads import ARRIVAL_ORDER, latest, records

# Maps short sport names to the feed's sport keys.
SPORT_ALIASES = {
    "nba": "basketball_nba",
    "nfl": "americanfootball_nfl",
    "mlb": "baseball_mlb",
    "nhl": "icehockey_nhl",
    "epl": "soccer_epl",
    "cricket_ipl": "cricket_ipl",
    "cricket_test": "cricket_test_match",
    "cricket_odi": "cricket_odi",
    "cricket_t20": "cricket_international_t20",
    "mma": "mma_mixed_martial_arts",
}

# Key columns of a quote, and the sort columns that determine the latest quote per key.
QUOTE_KEY = ("event_id", "bookmaker", "market", "selection")
QUOTE_ORDER = (*ARRIVAL_ORDER, "bookmaker_no", "market_no", "outcome_no")


def sports(payloads: DataFrame) -> DataFrame:
    """Return the latest record for each sport."""
    return latest(records(payloads, "odds", "sports"), ["key"])


def _parse_events(payloads: DataFrame, endpoint: str, sport: str | None) -> DataFrame:
    events_df = records(payloads, "odds", endpoint).withColumnsRenamed(
        {"id": "event_id", "sport_key": "sport"}
    )
    return apply_filters(events_df, sport=SPORT_ALIASES.get(sport, sport))


def outcomes(
    payloads: DataFrame,
    sport: str | None = None,
    markets: str | Sequence[str] | None = None,
) -> DataFrame:
    """Flatten odds to one row per poll, event, bookmaker, market and outcome. ``sport`` is a sport key or alias."""
    events_df = _parse_events(payloads, "odds", sport)
    flattened_df = (
        events_df.select("*", F.posexplode("bookmakers").alias("bookmaker_no", "offer"))
        .select(
            "*",
            F.col("offer.title").alias("bookmaker"),
            F.posexplode("offer.markets").alias("market_no", "book"),
        )
        .select(
            "*",
            F.col("book.key").alias("market"),
            F.posexplode("book.outcomes").alias("outcome_no", "outcome"),
        )
        .select(
            "*",
            F.col("outcome.name").alias("selection"),
            "outcome.price",
            "outcome.point",
        )
        .drop("bookmakers", "offer", "book", "outcome")
    )
    return apply_filters(flattened_df, market=markets)


def quotes(
    payloads: DataFrame,
    markets: str | Sequence[str] | None = None,
    before_start: bool = False,
) -> DataFrame:
    """Return outcomes with a non-null price and ``QUOTE_KEY``, optionally only those fetched before the event began."""
    quotes_df = outcomes(payloads, markets=markets).dropna(subset=[*QUOTE_KEY, "price"])
    if before_start:
        quotes_df = quotes_df.filter(
            F.col("fetched_at") < F.col("commence_time").try_cast("timestamp_ntz")
        )
    return quotes_df.select(*QUOTE_KEY, *QUOTE_ORDER, "price", "point")


def _get_team_score(team: Column) -> Column:
    return F.try_element_at(
        F.filter("scores", lambda entry: entry["name"] == team), F.lit(-1)
    )["score"]


def scores(payloads: DataFrame, sport: str | None = None) -> DataFrame:
    """Return one row per poll and event, with the last score listed for each team.

    If both teams have the same name, the score is assigned to the home team and ``away_score`` is null.
    """
    home = F.col("home_team")
    away = F.col("away_team")
    score_cols = {
        "home_score": _get_team_score(home),
        "away_score": _get_team_score(F.nullif(away, home)),
    }
    return (
        _parse_events(payloads, "scores", sport).withColumns(score_cols).drop("scores")
    )
