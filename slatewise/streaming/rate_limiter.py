"""Compute rate-limit decisions for an out-of-order request stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slatewise.operators.keyed import lookup
from slatewise.operators.rate_limit import RateLimit
from slatewise.streaming.sinks import UpsertTable, start_foreach_batch

_DECISION_SCHEMA = "request_id bigint, client string, received_at timestamp_ntz, recent_accepted int, accepted boolean"
_REQUEST_COLUMNS = ("request_id", "client", "received_at")


class RateLimiter:
    """Uses the decision table as its state, because a late request can change every later decision for its client.

    Each batch replays each client's requests from that client's earliest new request. Without late rows, this covers
    only the batch itself and the accepted requests in the preceding window.
    """

    def __init__(
        self, requests: DataFrame, output_dir: str, rule: RateLimit = RateLimit()
    ):
        with_client_df = requests.withColumn(
            "client", F.coalesce("client_host", F.lit("unknown"))
        )
        self._requests = with_client_df.select(*_REQUEST_COLUMNS)
        self._folder = output_dir
        self._rule = rule
        self._table = UpsertTable(
            requests.sparkSession,
            f"{output_dir}/verdicts",
            _DECISION_SCHEMA,
            _REQUEST_COLUMNS,
        )

    def _judge(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = F.col("received_at")
        window = F.make_dt_interval(secs=F.lit(self._rule.window_seconds))
        replay_starts = batch_df.groupBy("client").agg(
            F.min(event_time).alias("restart")
        )
        # Use the batch's minimum timestamp as a literal so predicate pushdown can skip older files.
        min_time = F.lit(
            batch_df.agg(F.min(event_time).cast("string")).first()[0]
        ).cast("timestamp_ntz")
        history = lookup(
            self._table.read().filter(event_time > min_time - window),
            replay_starts,
            ["client"],
            "inner",
        )
        is_affected = event_time >= F.col("restart")
        # Accepted requests within one window never exceed the limit, so replaying them restores the client's state.
        replay_df = history.filter(
            is_affected | (F.col("accepted") & (event_time > F.col("restart") - window))
        )
        decisions = self._rule.judge(
            batch_df.unionByName(replay_df.select(*_REQUEST_COLUMNS)).distinct()
        )
        self._table.write(
            lookup(decisions, replay_starts, ["client"])
            .filter(is_affected)
            .drop("restart"),
            batch_id,
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(self._requests, self._folder, self._judge, every)

    def verdicts(self) -> DataFrame:
        """Return the current rate-limit decision for every processed request."""
        return self._table.read()
