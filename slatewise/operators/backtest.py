"""Backtest a betting strategy against historical quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions.numeric import DECIMALS, snap_to_zero
from slatewise.functions.odds import BET_THRESHOLD, expected_value, payout


def daily_profit(
    quotes: DataFrame,
    by: Sequence[str],
    date_col: str,
    threshold: float = BET_THRESHOLD,
) -> DataFrame:
    """Stake one unit on each quote whose expected value exceeds ``threshold``, and aggregate by group and day.

    Each quote has a ``probability``, American ``odds`` and, once settled, a ``result`` of 1 or 0. Profits include only
    settled bets, and ``running_roi`` is the cumulative profit per settled bet up to and including that day.
    """
    ev = expected_value(F.col("probability"), F.col("odds"))
    result = F.col("result")
    is_bet = F.round(ev, DECIMALS) > threshold
    is_settled = is_bet & result.isin(0, 1)

    def sum_settled(amount: Column) -> Column:
        return snap_to_zero(F.sum(F.when(is_settled, amount).otherwise(0.0)))

    daily_df = quotes.groupBy(*by, date_col).agg(
        F.count("*").alias("quotes"),
        F.count_if(is_bet).alias("bets"),
        F.count_if(is_settled).alias("settled"),
        F.count_if(is_bet & (result == 1)).alias("won"),
        sum_settled(ev).alias("expected_profit"),
        sum_settled(F.when(result == 1, payout(F.col("odds"))).otherwise(-1.0)).alias(
            "profit"
        ),
    )
    window = Window.partitionBy(*by).orderBy(date_col)
    return daily_df.withColumn(
        "running_roi",
        F.try_divide(F.sum("profit").over(window), F.sum("settled").over(window)),
    )
