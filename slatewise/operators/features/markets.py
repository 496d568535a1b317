"""Betting market features. The builders are stateless projections, so they also work on streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import as_indicator, snap_to_zero
from slatewise.functions.odds import (
    is_prediction_correct,
    expected_value,
    implied_probability,
    recommendation,
)
from slatewise.operators.frames import has_columns, nan_to_null, present

# A line move is significant when it exceeds this fraction of the opening line.
SIGNIFICANT_MOVE = 0.05


def add_line_movement(df: DataFrame) -> DataFrame:
    """Add the size and direction of the line movement between open and close."""
    if not has_columns(df, "opening_line", "closing_line"):
        return df
    movement = F.col("closing_line") - F.col("opening_line")
    relative_movement = F.try_divide(movement, F.abs("opening_line"))
    return df.withColumns(
        {
            "line_movement": movement,
            "line_movement_pct": relative_movement,
            "line_moved_direction": F.signum(movement).try_cast("int"),
            "significant_move": as_indicator(
                F.abs(relative_movement) > SIGNIFICANT_MOVE
            ),
        }
    )


def add_implied_probabilities(df: DataFrame) -> DataFrame:
    """Add the win probabilities implied by the closing and opening odds."""
    output_cols = {
        "closing_odds": "implied_probability",
        "opening_odds": "opening_implied_prob",
    }
    return df.withColumns(
        {
            output_cols[odds_col]: implied_probability(F.col(odds_col))
            for odds_col in present(df, output_cols)
        }
    )


def add_expected_value(
    df: DataFrame, probability: str = "implied_probability"
) -> DataFrame:
    """Add the expected value of a bet at the closing odds.

    The default implied probability always gives zero, so pass a model's probability column instead.
    """
    if not has_columns(df, probability, "closing_odds"):
        return df
    ev = expected_value(F.col(probability), F.col("closing_odds"))
    return df.withColumns(
        {"expected_value": ev, "ev_positive": as_indicator(ev > 1e-12)}
    )


def add_closing_line_value(df: DataFrame) -> DataFrame:
    """Add closing line value (``clv``), which is positive when the implied probability fell between open and close."""
    if not has_columns(df, "opening_implied_prob", "implied_probability"):
        return df
    opening_prob = F.col("opening_implied_prob")
    clv = opening_prob - F.col("implied_probability")
    return df.withColumns(
        {
            "clv": clv,
            "clv_pct": F.try_divide(clv, opening_prob),
            "beat_closing_line": as_indicator(clv > 0),
        }
    )


def add_efficiency(df: DataFrame) -> DataFrame:
    """Add market efficiency features that measure how well the closing odds predicted the result."""
    if not has_columns(df, "implied_probability", "result"):
        return df
    probability = F.col("implied_probability")
    result = F.col("result")
    is_correct = as_indicator(is_prediction_correct(probability, result))
    return df.withColumns(
        {
            "prediction_correct": is_correct,
            "calibration_error": F.abs(probability - result),
        }
    )


def add_market_features(markets_df: DataFrame) -> DataFrame:
    """Add all market features."""
    return (
        nan_to_null(markets_df)
        .transform(add_line_movement)
        .transform(add_implied_probabilities)
        .transform(add_expected_value)
        .transform(add_closing_line_value)
        .transform(add_efficiency)
    )


def evaluate_bets(
    df: DataFrame, odds_col: str, probability: str, mark_marginal: bool = True
) -> DataFrame:
    """Compare quoted odds with an estimated win probability, adding the expected value, edge and recommendation."""
    implied_prob = implied_probability(F.col(odds_col))
    ev = expected_value(F.col(probability), F.col(odds_col))
    return df.withColumns(
        {
            "implied_probability": implied_prob,
            "expected_value": ev,
            "edge": F.col(probability) - implied_prob,
            "recommendation": recommendation(ev, mark_marginal),
        }
    )


def compute_ev_sensitivity(
    df: DataFrame,
    odds_col: str,
    estimate_col: str,
    n_points: int = 50,
    reach: float = 0.2,
) -> DataFrame:
    """Compute each bet's expected value at evenly spaced probabilities within ``reach`` of its estimate."""
    lower = F.greatest(F.lit(0.01), F.col(estimate_col) - reach)
    upper = F.least(F.lit(0.99), F.col(estimate_col) + reach)
    return (
        df.withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .withColumn(
            "probability", lower + (upper - lower) * F.col("point_no") / (n_points - 1)
        )
        .withColumn(
            "expected_value",
            snap_to_zero(expected_value(F.col("probability"), F.col(odds_col))),
        )
    )
