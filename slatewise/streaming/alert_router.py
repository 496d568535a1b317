"""Route each alert to the destination table and any registered handlers for its level."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slatewise.operators.alerts import ALERT_LEVELS
from slatewise.operators.frames import create_literal_df, union_all
from slatewise.streaming.repeats import deduplicate_stream
from slatewise.streaming.sinks import AppendTable, start_foreach_batch
from slatewise.workspace import map_concurrently, materialize

UNROUTED = "unrouted"
DESTINATIONS = (*ALERT_LEVELS, UNROUTED)

Handler = Callable[[DataFrame, int], None]

_FAILURE_SCHEMA = "batch_id bigint, destination string, handler string, error string"


class AlertRouter:
    """Writes each alert to its destination table exactly once."""

    def __init__(
        self, alert_log: DataFrame, output_dir: str, horizon: str | None = None
    ):
        spark = alert_log.sparkSession
        level = F.col("level")
        self._alerts = (
            deduplicate_stream(
                alert_log.filter(F.col("action") == "trigger"),
                "log_id",
                "logged_at",
                horizon,
            )
            .withColumn(
                "destination",
                F.when(level.isin(*ALERT_LEVELS), level).otherwise(UNROUTED),
            )
            .select(
                "log_id",
                "destination",
                "monitor_id",
                "alert_id",
                "logged_at",
                "source",
                "message",
                "details",
            )
        )
        self._folder = output_dir
        self._tables = {
            name: AppendTable(spark, f"{output_dir}/{name}", self._alerts.schema)
            for name in DESTINATIONS
        }
        self._failures = AppendTable(spark, f"{output_dir}/failures", _FAILURE_SCHEMA)
        self._handlers: dict[str, dict[str, Handler]] = {
            name: {} for name in DESTINATIONS
        }

    def add_handler(self, destination: str, name: str, handler: Handler) -> None:
        """Register ``handler`` to be called with each micro-batch's alerts for ``destination`` and the batch id.

        After a restart, the last batch may be replayed with the same id. Handler exceptions are recorded in
        ``failures`` and do not stop delivery.
        """
        self._handlers[destination][name] = handler

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df, _ = materialize(batch_df)

        def deliver_to(destination: str) -> list[tuple]:
            alerts = batch_df.filter(F.col("destination") == destination)
            failures = []
            self._tables[destination].write(alerts, batch_id)
            for name, handler in self._handlers[destination].items():
                try:
                    handler(alerts, batch_id)
                except Exception as error:
                    failures.append((batch_id, destination, name, repr(error)))
            return failures

        failures = sum(
            map_concurrently(batch_df.sparkSession, deliver_to, DESTINATIONS), []
        )
        if failures:
            self._failures.write(
                create_literal_df(batch_df.sparkSession, failures, _FAILURE_SCHEMA),
                batch_id,
            )

    def start(self, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(self._alerts, self._folder, self._deliver, every)

    def delivered(self, *destinations: str) -> DataFrame:
        """Return the alerts delivered to ``destinations``, or to all destinations by default."""
        return union_all(
            self._tables[name].read() for name in destinations or DESTINATIONS
        )

    def failures(self) -> DataFrame:
        """Return one row per failed handler call, with its batch id and error."""
        return self._failures.read()
