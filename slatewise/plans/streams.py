"""Streaming jobs that process all available raw data. Rerunning with the same ``output_dir`` resumes the stream."""

from pyspark.sql import DataFrame, SparkSession

from slatewise.models.training import serving_registry
from slatewise.operators.rate_limit import RateLimit
from slatewise.sources.requests import risk_requests
from slatewise.sources.tables import read_stream, read_table
from slatewise.streaming.alert_router import AlertRouter
from slatewise.streaming.drift_watch import DriftMonitor
from slatewise.streaming.feed_refresh import FeedRefresher
from slatewise.streaming.odds_board import OddsBoard
from slatewise.streaming.rate_limiter import RateLimiter
from slatewise.streaming.repeats import deduplicate_stream
from slatewise.streaming.scoring import SERVED_MODELS, RequestScorer
from slatewise.streaming.user_behavior import LiveUserBehavior
from slatewise.workspace import output_folder


def stream_refresh_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append newly landed responses to one table per feed endpoint and return each endpoint's status."""
    folder = f"{output_folder(spark, output_dir)}/feeds"
    refresher = FeedRefresher(
        read_stream(spark, data_dir, "feed_payloads"), folder, horizon
    )
    refresher.start().awaitTermination()
    return refresher.status()


def stream_odds_board(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Update the odds board and return the latest prices."""
    board = OddsBoard(
        read_stream(spark, data_dir, "feed_payloads"),
        f"{output_folder(spark, output_dir)}/odds_board",
    )
    board.start().awaitTermination()
    return board.prices()


def stream_user_behavior(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each user's behavior features from new entries and return the feature table."""
    folder = f"{output_folder(spark, output_dir)}/user_behavior"
    behavior = LiveUserBehavior(read_stream(spark, data_dir, "user_entries"), folder)
    behavior.start().awaitTermination()
    output_columns = (
        "user_id",
        "entry_count",
        "avg_score",
        "score_std",
        "max_payout",
        "avg_payout",
        "score_consistency",
    )
    return behavior.features().select(*output_columns)


def stream_rate_limit(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = 100,
    window_seconds: int = 60,
    output_dir: str | None = None,
) -> DataFrame:
    """Label each request as accepted or rejected under a per-client rate limit and return all decisions."""
    folder = f"{output_folder(spark, output_dir)}/rate_limit"
    limiter = RateLimiter(
        read_stream(spark, data_dir, "api_requests"),
        folder,
        RateLimit(limit, window_seconds),
    )
    limiter.start().awaitTermination()
    return limiter.verdicts()


def stream_hourly_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Measure the hourly drift of win rates in risk scoring requests, using the user profiles as the baseline."""
    requests = risk_requests(read_stream(spark, data_dir, "api_requests"))
    deduped_df = deduplicate_stream(
        requests.select("request_id", "received_at", "win_rate").dropna(),
        "request_id",
        "received_at",
        horizon,
    )
    folder = f"{output_folder(spark, output_dir)}/hourly_drift"
    monitor = DriftMonitor(
        deduped_df,
        folder,
        read_table(spark, data_dir, "user_profiles"),
        ["win_rate"],
        "received_at",
    )
    monitor.start().awaitTermination()
    hourly_drift = monitor.results().withColumnRenamed("window_start", "hour_start")
    return hourly_drift.select(
        "hour_start", "n_values", "psi", "interpretation", "drifted"
    )


def stream_route_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Route each new alert to the destination for its level and return all delivered alerts."""
    folder = f"{output_folder(spark, output_dir)}/routed_alerts"
    router = AlertRouter(read_stream(spark, data_dir, "alert_log"), folder, horizon)
    router.start().awaitTermination()
    return router.delivered()


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    horizon: str | None = None,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score new requests with the saved models and the market rule, flag anomalous users, and return all results."""
    registry = serving_registry(spark, data_dir, model_dir, SERVED_MODELS)
    folder = f"{output_folder(spark, output_dir)}/scored_requests"
    scorer = RequestScorer(
        read_stream(spark, data_dir, "api_requests"), folder, registry, horizon
    )
    scorer.start().awaitTermination()
    return scorer.answers()
