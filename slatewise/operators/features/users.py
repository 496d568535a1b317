"""User features from profiles and entries: engagement, finances, risk and playing behavior."""

from datetime import datetime
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.fantasy import RISK_LEVELS, account_tier
from slatewise.functions.numeric import (
    bin_with_labels,
    as_indicator,
    number,
    sample_variance,
    sum_of,
)
from slatewise.operators.frames import alias_columns, has_columns, nan_to_null, present
from slatewise.operators.keyed import lookup
from slatewise.operators.quantiles import column_quantile

DORMANT_AFTER_DAYS = 30

# Bin edges and labels for the win-rate tiers.
WIN_RATE_EDGES = (0, 0.3, 0.45, 0.55, 0.7, 1)
WIN_RATE_TIERS = ("low", "below_avg", "average", "above_avg", "high")

# A user scores one risk point per threshold exceeded, and two for being in the top decile of total wagered.
RISK_THRESHOLDS = {
    "win_rate": (0.55, 0.65),
    "roi": (0.05, 0.15),
    "entries_per_day": (10,),
}
HEAVY_WAGER_QUANTILE = 0.9


def _replace_zero_with_one(value: Column) -> Column:
    return F.when(value == 0, 1).otherwise(value)


def _full_days_between(start_col: str, as_of: datetime) -> Column:
    """Count complete 24-hour periods. ``date_diff`` alone would count calendar day boundaries."""
    start = F.col(start_col).cast("timestamp_ntz")
    end = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    calendar_days = F.date_diff(end.cast("date"), start.cast("date"))
    return calendar_days - (start + F.make_dt_interval(calendar_days) > end).cast("int")


def _roi_expr(wagered_col: str, won_col: str) -> Column:
    return F.try_divide(F.col(won_col) - F.col(wagered_col), F.col(wagered_col))


def add_engagement_features(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add account age, days since last activity, daily activity rates and a dormancy flag."""
    elapsed_cols = {"join_date": "account_age_days", "last_active": "days_since_active"}
    df = df.withColumns(
        {
            elapsed_cols[name]: _full_days_between(name, as_of)
            for name in present(df, elapsed_cols)
        }
    )
    if has_columns(df, "account_age_days"):
        rate_cols = {
            "total_entries": "entries_per_day",
            "total_contests": "contests_per_day",
        }
        age_days = _replace_zero_with_one(F.col("account_age_days"))
        df = df.withColumns(
            {rate_cols[name]: F.col(name) / age_days for name in present(df, rate_cols)}
        )
    if has_columns(df, "days_since_active"):
        df = df.withColumn(
            "is_dormant", as_indicator(F.col("days_since_active") > DORMANT_AFTER_DAYS)
        )
    return df


def add_financial_features(df: DataFrame) -> DataFrame:
    """Add ROI, profit margin, the ratio of average fee to average wager, and the win-rate tier."""
    features = {}
    if has_columns(df, "total_wagered", "total_won"):
        features["roi"] = features["profit_margin"] = _roi_expr(
            "total_wagered", "total_won"
        )
    if has_columns(df, "total_wagered", "net_profit"):
        features["profit_margin"] = F.try_divide("net_profit", "total_wagered")
    if has_columns(df, "total_wagered", "total_entries", "avg_entry_fee"):
        avg_wager = F.col("total_wagered") / _replace_zero_with_one(
            F.col("total_entries")
        )
        features["fee_to_wagered_ratio"] = F.try_divide("avg_entry_fee", avg_wager)
    if has_columns(df, "win_rate"):
        features["win_rate_tier"] = bin_with_labels(
            F.col("win_rate"), WIN_RATE_EDGES, WIN_RATE_TIERS
        )
    return df.withColumns(features)


def add_risk_features(df: DataFrame) -> DataFrame:
    """Add a risk score and a ``risk_level`` that bins it into thirds of the maximum observed score."""
    risk_points = [
        as_indicator(F.col(name) > threshold)
        for name in present(df, RISK_THRESHOLDS)
        for threshold in RISK_THRESHOLDS[name]
    ]
    if has_columns(df, "total_wagered"):
        wager_threshold = column_quantile(df, "total_wagered", HEAVY_WAGER_QUANTILE)
        risk_points.append(
            2 * as_indicator(F.col("total_wagered") > number(wager_threshold))
        )
    scored_df = df.withColumn("computed_risk_score", sum_of(risk_points))
    max_score = scored_df.agg(F.max("computed_risk_score")).first()[0] or 0
    risk_level = bin_with_labels(
        F.col("computed_risk_score"),
        [-inf, 0.33 * max_score, 0.66 * max_score, inf],
        RISK_LEVELS,
    )
    return scored_df.withColumn("risk_level", risk_level)


def aggregate_user_behavior(entries_df: DataFrame) -> DataFrame:
    """Aggregate scores and payouts per user. This is a single aggregation, so ``entries_df`` may be a stream."""
    aggregates = {}
    if has_columns(entries_df, "total_score"):
        aggregates |= {
            "avg_score": F.avg("total_score"),
            "score_std": F.sqrt(sample_variance(F.col("total_score"))),
        }
    if has_columns(entries_df, "payout"):
        aggregates |= {"max_payout": F.max("payout"), "avg_payout": F.avg("payout")}
    if "avg_score" in aggregates:
        coeff_of_variation = F.try_divide(
            aggregates["score_std"], aggregates["avg_score"]
        )
        aggregates["score_consistency"] = F.coalesce(1 - coeff_of_variation, F.lit(1.0))
    valid_df = nan_to_null(entries_df).filter(F.col("user_id").isNotNull())
    return valid_df.groupBy("user_id").agg(
        *alias_columns(aggregates), F.count("*").alias("entry_count")
    )


def add_user_features(
    profiles_df: DataFrame, as_of: datetime, entries_df: DataFrame | None = None
) -> DataFrame:
    """Add all user features relative to ``as_of``. Behavior features are null for users with no entries."""
    features_df = add_risk_features(
        add_financial_features(add_engagement_features(nan_to_null(profiles_df), as_of))
    )
    return (
        features_df
        if entries_df is None
        else features_df.join(aggregate_user_behavior(entries_df), "user_id", "left")
    )


def derive_financial_features(df: DataFrame) -> DataFrame:
    """Fill null ``avg_entry_fee``, ``total_won`` and ``net_profit`` values in rows where ``roi`` is known."""
    wagered = F.col("total_wagered")
    roi = F.col("roi")
    derived = {
        "avg_entry_fee": F.when(
            roi.isNotNull(), wagered / F.greatest("total_entries", F.lit(1))
        ),
        "total_won": wagered * (1 + roi),
        "net_profit": wagered * roi,
    }
    return df.withColumns(
        {name: F.coalesce(name, value) for name, value in derived.items()}
    )


def assign_wager_tiers(
    profiles_df: DataFrame, entries_df: DataFrame, contests_df: DataFrame
) -> DataFrame:
    """Sum each user's wagers and winnings over settled entries, and assign an account tier by amount wagered.

    Amounts are summed as decimals so that summation order cannot move a user across a tier boundary.
    """
    fees_df = (
        contests_df.filter(F.col("entry_fee") >= 0)
        .groupBy("contest_id")
        .agg(F.max("entry_fee").alias("fee"))
    )
    settled_df = lookup(
        entries_df.dropna(subset=["user_id", "contest_id", "payout"]),
        fees_df,
        ["contest_id"],
        "inner",
    )

    def sum_currency(amount_col: str) -> Column:
        return F.round(F.sum(F.col(amount_col).try_cast("decimal(28,8)")), 2).cast(
            "double"
        )

    totals_df = settled_df.groupBy("user_id").agg(
        F.count("*").alias("entries"),
        sum_currency("fee").alias("wagered"),
        sum_currency("payout").alias("won"),
    )
    accounts_df = (
        profiles_df.select("user_id")
        .join(totals_df, "user_id", "left")
        .fillna(0, ["entries", "wagered", "won"])
    )
    return accounts_df.withColumns(
        {
            "roi": _roi_expr("wagered", "won"),
            "wager_tier": account_tier(F.col("wagered")),
        }
    )
