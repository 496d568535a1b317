"""The operator's business rules: fantasy scoring, salary value, account tiers and risk classes."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

from slatewise.functions.numeric import bin_with_labels, sum_of

# Fantasy points per unit of each box-score statistic.
SCORING_WEIGHTS = {
    "pts": 1.0,
    "ast": 1.5,
    "reb": 1.25,
    "stl": 2.0,
    "blk": 2.0,
    "turnover": -0.5,
}

RISK_LEVELS = ("low", "medium", "high")


def fantasy_points() -> Column:
    """Return the unrounded fantasy points for a box-score row, or null if any scored statistic is null."""
    return sum_of(
        F.col(statistic) * weight for statistic, weight in SCORING_WEIGHTS.items()
    )


def value_per_thousand(points: Column, salary: Column) -> Column:
    """Return points per 1,000 of salary, or 0 if the salary is zero or negative."""
    return F.when(salary > 0, F.try_divide(points, salary / 1000)).when(
        salary <= 0, 0.0
    )


def value_rating(value: Column) -> Column:
    """Rate points per 1,000 of salary as Fair, Good or Excellent."""
    return bin_with_labels(value, [-inf, 3, 5, inf], ["Fair", "Good", "Excellent"])


def account_tier(wagered: Column) -> Column:
    """Return the account tier for the total amount wagered."""
    return bin_with_labels(
        wagered,
        [-inf, 1_000, 10_000, 50_000, inf],
        ["bronze", "silver", "gold", "platinum"],
    )


def risk_class(risk_score: Column) -> Column:
    """Map a risk score from 0 to 100 to an index into ``RISK_LEVELS``, or null if it is out of range."""
    return bin_with_labels(risk_score, [-1, 33, 66, 100], [0, 1, 2])
