"""Score parsed requests with loaded models. These functions are shared by the batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.fantasy import RISK_LEVELS, value_per_thousand, value_rating
from slatewise.functions.odds import payout
from slatewise.models.anomaly import AnomalyModel
from slatewise.models.features import MARKET_PRICES
from slatewise.models.market import MarketModel
from slatewise.models.performance import PerformanceModel
from slatewise.models.risk import CLASS_PROBABILITIES, RiskModel
from slatewise.operators.cleaning import drop_incomplete_rows
from slatewise.operators.features.markets import evaluate_bets
from slatewise.operators.frames import union_all
from slatewise.sources.requests import (
    filter_valid_requests,
    parse_market_requests,
    performance_requests,
    refused,
    risk_requests,
)
from slatewise.workspace import reusable


def answer_performance(requests: DataFrame, model: PerformanceModel) -> DataFrame:
    """Add the predicted points and their value relative to salary."""
    value = value_per_thousand(F.col("prediction"), F.col("salary"))
    output_cols = {
        "value_per_1k": value,
        "value_rating": value_rating(value),
        "model_version": F.lit(model.version),
    }
    return model.transform(requests).withColumns(output_cols)


def answer_risk(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Add the class probabilities, the most probable ``risk_level`` and its confidence."""
    output_cols = {
        "risk_level": F.get(F.lit(list(RISK_LEVELS)), "predicted_class"),
        "confidence_pct": 100 * F.greatest(*CLASS_PROBABILITIES),
        "model_version": F.lit(model.version),
    }
    return model.transform(requests).withColumns(output_cols).drop("predicted_class")


def price_open_markets(markets: DataFrame, model: MarketModel) -> DataFrame:
    """Evaluate the closing odds of each unsettled market against the predicted win probability."""
    unsettled = drop_incomplete_rows(markets, MARKET_PRICES).filter(
        F.col("result").isNull() & (F.col("closing_odds") != 0)
    )
    priced = model.transform(unsettled).withColumn(
        "payout", payout(F.col("closing_odds"))
    )
    return evaluate_bets(priced, "closing_odds", "win_probability", mark_marginal=False)


def score_all_requests(
    requests: DataFrame,
    performance: PerformanceModel,
    risk: RiskModel,
    anomaly: AnomalyModel,
) -> DataFrame:
    """Return a ``score`` and ``label`` per request to the three scoring routes. ``scored`` is false if invalid."""
    parsed = (
        parse_market_requests(requests),
        performance_requests(requests),
        risk_requests(requests),
    )
    # The valid and rejected branches both read the parsed requests, so reuse them to avoid parsing each body twice.
    markets, players, users = parsed if requests.isStreaming else map(reusable, parsed)

    def format_response(
        scored_df: DataFrame, score_col: str, label_col: str, *extra_cols: str
    ) -> DataFrame:
        result_cols = (
            F.lit(True).alias("scored"),
            F.col(score_col).alias("score"),
            F.col(label_col).alias("label"),
        )
        return scored_df.select("request_id", "route", *result_cols, *extra_cols)

    bets = evaluate_bets(
        filter_valid_requests(markets), "odds", "estimated_probability"
    )
    risks = anomaly.transform(answer_risk(filter_valid_requests(users), risk))
    rejected = union_all(map(refused, (markets, players, users)))
    return union_all(
        [
            format_response(bets, "expected_value", "recommendation"),
            format_response(
                answer_performance(filter_valid_requests(players), performance),
                "prediction",
                "value_rating",
            ),
            format_response(
                risks, "confidence_pct", "risk_level", "anomaly_score", "is_anomaly"
            ),
            rejected.select("request_id", "route", F.lit(False).alias("scored")),
        ]
    )
