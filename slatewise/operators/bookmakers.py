"""Market and bookmaker analytics derived from odds history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.operators.features.markets import add_market_features
from slatewise.operators.keyed import lookup


def get_opening_and_closing_quotes(
    quotes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the quote count and the opening and closing odds and line for each selection."""
    quote = F.struct(*order, "price", "point")
    opening, closing = F.min(quote), F.max(quote)
    return quotes.groupBy(*keys).agg(
        F.count("*").alias("quotes"),
        opening["price"].alias("opening_odds"),
        closing["price"].alias("closing_odds"),
        opening["point"].alias("opening_line"),
        closing["point"].alias("closing_line"),
    )


def _score_sort_key(score_col: str) -> Column:
    """Build a key that sorts digit strings of any length numerically. Any other value gives null."""
    digits = F.regexp_extract(score_col, r"\A0*([0-9]+)\z", 1)
    return F.when(
        digits != "", F.struct(F.length(digits).alias("length"), digits.alias("digits"))
    )


def get_team_results(final_scores: DataFrame) -> DataFrame:
    """Return one row per team (``selection``) with a ``result`` of 1 or 0 for each completed event with a winner."""
    home = _score_sort_key("home_score")
    away = _score_sort_key("away_score")
    team_results = [
        F.struct(F.col(team_col).alias("selection"), won.cast("int").alias("result"))
        for team_col, won in (("home_team", home > away), ("away_team", home < away))
    ]
    return final_scores.filter(F.col("completed") & (home != away)).select(
        "event_id", F.inline(F.array(*team_results))
    )


def compute_bookmaker_efficiency(prices: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the accuracy and mean calibration error of each bookmaker's ``closing_odds``."""
    return (
        add_market_features(lookup(prices, results, ["event_id", "selection"], "inner"))
        .groupBy("bookmaker")
        .agg(
            F.count("*").alias("quotes"),
            F.avg("prediction_correct").alias("accuracy"),
            F.avg("calibration_error").alias("mean_calibration_error"),
        )
    )
