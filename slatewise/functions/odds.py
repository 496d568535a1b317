"""Betting calculations for American odds: +150 wins 150 on a stake of 100, and -150 wins 100 on a stake of 150."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected profit per unit staked above which a bet is recommended.
BET_THRESHOLD = 0.02


def implied_probability(odds: Column) -> Column:
    """Return the break-even win probability implied by the odds."""
    abs_odds = F.abs(odds.cast("double"))
    return F.when(odds > 0, 100.0).otherwise(abs_odds) / (abs_odds + 100)


def payout(odds: Column) -> Column:
    """Return the profit per unit staked on a winning bet, or null for odds of 0."""
    return F.when(odds > 0, odds / 100).otherwise(
        F.try_divide(F.lit(100.0), F.abs(odds.cast("double")))
    )


def expected_value(probability: Column, odds: Column) -> Column:
    """Return the expected profit per unit staked, given the win probability."""
    return probability * payout(odds) - (1 - probability)


def recommendation(value: Column, mark_marginal: bool = True) -> Column:
    """Label an expected value Bet or Pass, or optionally Marginal if it is positive but not above ``BET_THRESHOLD``."""
    label_expr = F.when(value > BET_THRESHOLD, "Bet")
    return (
        label_expr.when(value > 0, "Marginal") if mark_marginal else label_expr
    ).otherwise("Pass")


def is_prediction_correct(probability: Column, outcome: Column) -> Column:
    """Return whether the predicted class (probability above 0.5) matches the actual outcome."""
    return outcome == (probability > 0.5).cast("int")
