"""Streaming model inference for scoring requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slatewise.models.anomaly import AnomalyModel
from slatewise.models.performance import PerformanceModel
from slatewise.models.registry import ModelRegistry
from slatewise.models.risk import RiskModel
from slatewise.models.scoring import score_all_requests
from slatewise.sources.requests import MARKET_ROUTE, PERFORMANCE_ROUTE, RISK_ROUTE
from slatewise.streaming.repeats import deduplicate_stream
from slatewise.streaming.sinks import AppendTable, start_foreach_batch
from slatewise.workspace import map_concurrently, materialize

SERVED_MODELS = (PerformanceModel, RiskModel, AnomalyModel)

_RESPONSE_SCHEMA = (
    "request_id bigint, route string, scored boolean, score double, label string, anomaly_score double, "
    "is_anomaly boolean"
)


class RequestScorer:
    """Scores requests with models loaded once at startup, so retraining does not affect a running query."""

    def __init__(
        self,
        requests: DataFrame,
        output_dir: str,
        registry: ModelRegistry,
        horizon: str | None = None,
    ):
        scoring_requests = requests.filter(
            F.col("route").isin(MARKET_ROUTE, PERFORMANCE_ROUTE, RISK_ROUTE)
        )
        self._requests = deduplicate_stream(
            scoring_requests, "request_id", "received_at", horizon
        )
        self._folder = output_dir
        self._registry = registry
        self._table = AppendTable(
            requests.sparkSession, f"{output_dir}/answers", _RESPONSE_SCHEMA
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        models = map_concurrently(
            self._registry.spark, self._registry.load, SERVED_MODELS
        )

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            requests_df, _ = materialize(batch_df)
            self._table.write(score_all_requests(requests_df, *models), batch_id)

        return start_foreach_batch(self._requests, self._folder, score_batch, every)

    def answers(self) -> DataFrame:
        """Return one response row per processed request."""
        return self._table.read()
