"""Incrementally ingest new feed payloads into one table per endpoint."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slatewise.operators.frames import create_literal_df, union_all
from slatewise.sources.feeds.cricket import DOCUMENT_ENDPOINTS
from slatewise.sources.feeds.payloads import (
    records,
    get_rejected_responses,
    extract_untyped_records,
    with_reject_reason,
)
from slatewise.sources.feeds.schemas import RECORD_SCHEMAS
from slatewise.streaming.repeats import deduplicate_stream
from slatewise.streaming.sinks import AppendTable, start_foreach_batch
from slatewise.workspace import map_concurrently, materialize

log = logging.getLogger(__name__)

_SOURCE_COLUMNS = ["feed", "endpoint"]
_LEDGER_SCHEMA = (
    "feed string, endpoint string, accepted bigint, rejected bigint, "
    "latest struct<fetched_at timestamp_ntz, payload_id bigint>"
)

# Tables are named ``<feed>/<endpoint>``. Undeclared endpoints share one table, which keeps the table count bounded.
_TYPED_TABLES = [
    f"{feed}/{endpoint}"
    for feed, endpoints in RECORD_SCHEMAS.items()
    for endpoint in endpoints
]
_DECLARED_TABLES = [
    *_TYPED_TABLES,
    *[f"cricket/{endpoint}" for endpoint in DOCUMENT_ENDPOINTS],
]
_UNDECLARED_TABLE = "undeclared"


def _destination_table() -> Column:
    name = F.concat_ws("/", *_SOURCE_COLUMNS)
    return F.when(name.isin(_DECLARED_TABLES), name).otherwise(_UNDECLARED_TABLE)


def _extract_records(accepted_df: DataFrame, table: str) -> DataFrame:
    if table in _TYPED_TABLES:
        return records(accepted_df, *table.split("/"), whole=True)
    return extract_untyped_records(accepted_df.filter(_destination_table() == table))


class FeedRefresher:
    """Stores every record as raw JSON, plus typed columns if its endpoint has a declared schema.

    Rejected responses go to ``errors``. If a table write fails, its payloads go to a retry queue with their batch id
    and the other tables are unaffected. Queued payloads are retried on every start and with every batch. A table
    commits its entire backlog in one version, so its last batch id is enough to tell which payloads are still pending.
    """

    def __init__(
        self, payloads: DataFrame, output_dir: str, horizon: str | None = None
    ):
        self._spark = payloads.sparkSession
        self._folder = output_dir
        self._no_payloads = create_literal_df(self._spark, [], payloads.schema)
        self._judged = with_reject_reason(
            deduplicate_stream(payloads, "payload_id", "fetched_at", horizon),
            check_form=True,
        )
        self._errors = AppendTable(
            self._spark,
            f"{output_dir}/errors",
            get_rejected_responses(self._judged).schema,
        )
        self._ledger = AppendTable(self._spark, f"{output_dir}/ledger", _LEDGER_SCHEMA)
        retry_schema = (
            f"{payloads.schema.toDDL()}, table string, error string, batch_id bigint"
        )
        self._parked = AppendTable(self._spark, f"{output_dir}/unwritten", retry_schema)

    def _table(self, name: str, records_df: DataFrame | None = None) -> AppendTable:
        """Return a record table. Without ``records_df`` to supply the schema, use it only to check write progress."""
        return AppendTable(
            self._spark,
            f"{self._folder}/tables/{name}",
            (records_df or self._no_payloads).schema,
        )

    def _deliver(self, incoming_df: DataFrame) -> dict[str, str]:
        """Append the newly accepted payloads and all pending retries. Return the error for each table that failed."""
        pending_df = (
            incoming_df
            if self._parked.last_batch() < 0
            else union_all([incoming_df, self.unwritten()])
        )

        def append_to_table(table_batch: tuple[str, int]) -> str | None:
            name, batch_id = table_batch
            try:
                records_df = _extract_records(pending_df, name)
                self._table(name, records_df).write(records_df, batch_id)
            except Exception as error:
                log.warning("The payloads for %s stay parked: %r", name, error)
                return repr(error)
            return None

        latest_batch_ids = dict(
            pending_df.groupBy(_destination_table()).max("batch_id").collect()
        )
        write_errors = map_concurrently(
            incoming_df.sparkSession, append_to_table, latest_batch_ids.items()
        )
        return {
            name: error for name, error in zip(latest_batch_ids, write_errors) if error
        }

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sort before materializing so each endpoint's job can skip the payload bodies of other endpoints.
        batch_df, _ = materialize(batch_df.sortWithinPartitions(_SOURCE_COLUMNS))
        if self._ledger.holds(batch_id):
            return
        is_valid = F.col("reason").isNull()
        accepted_df = batch_df.filter(is_valid).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        # If this batch was queued for retry before a restart, its unwritten payloads are read from the queue.
        failures = self._deliver(
            accepted_df.limit(0) if self._parked.holds(batch_id) else accepted_df
        )
        if failures:
            errors = F.broadcast(
                create_literal_df(
                    batch_df.sparkSession,
                    failures.items(),
                    "table string, error string",
                )
            )
            self._parked.write(
                accepted_df.withColumn("table", _destination_table()).join(
                    errors, "table"
                ),
                batch_id,
            )
        self._errors.write(get_rejected_responses(batch_df), batch_id)
        stats_df = batch_df.groupBy(_SOURCE_COLUMNS).agg(
            F.count_if(is_valid).alias("accepted"),
            F.count("reason").alias("rejected"),
            F.max(F.when(is_valid, F.struct("fetched_at", "payload_id"))).alias(
                "latest"
            ),
        )
        self._ledger.write(stats_df, batch_id)

    def start(self, every: str | None = None) -> StreamingQuery:
        if self._parked.last_batch() >= 0:
            self._deliver(self._no_payloads)
        return start_foreach_batch(self._judged, self._folder, self._refresh, every)

    def records(self, feed: str, endpoint: str) -> DataFrame:
        """Return all records ingested for an endpoint, including duplicates from overlapping polls."""
        name = f"{feed}/{endpoint}"
        if name in _DECLARED_TABLES:
            return self._table(name, _extract_records(self._no_payloads, name)).read()
        return self._undeclared().filter(
            (F.col("feed") == feed) & (F.col("endpoint") == endpoint)
        )

    def _undeclared(self) -> DataFrame:
        return self._table(
            _UNDECLARED_TABLE, extract_untyped_records(self._no_payloads)
        ).read()

    def errors(self) -> DataFrame:
        """Return the rejected payloads with their rejection reason."""
        return self._errors.read()

    def unwritten(self) -> DataFrame:
        """Return the valid payloads still awaiting retry after a failed table write, with the original error."""
        last_batch_ids = [
            (name, self._table(name).last_batch())
            for name in (*_DECLARED_TABLES, _UNDECLARED_TABLE)
        ]
        progress_df = F.broadcast(
            create_literal_df(
                self._spark, last_batch_ids, "table string, last_batch bigint"
            )
        )
        return (
            self._parked.read()
            .join(progress_df, "table")
            .filter("batch_id > last_batch")
            .drop("last_batch")
        )

    def status(self) -> DataFrame:
        """Return each endpoint's accepted and rejected payload counts, record count and latest valid payload id."""
        counts = [
            (*name.split("/"), self._table(name).rows_written())
            for name in _DECLARED_TABLES
        ]
        counts_df = create_literal_df(
            self._spark, counts, "feed string, endpoint string, records bigint"
        ).unionByName(
            self._undeclared()
            .groupBy(_SOURCE_COLUMNS)
            .agg(F.count("*").alias("records"))
        )
        totals = [F.sum(name).alias(name) for name in ("accepted", "rejected")]
        stats_df = (
            self._ledger.read()
            .groupBy(_SOURCE_COLUMNS)
            .agg(*totals, F.max("latest").alias("latest"))
        )
        exprs = (
            "accepted",
            "rejected",
            "coalesce(records, 0) as records",
            "latest.payload_id as latest_payload_id",
        )
        return stats_df.join(counts_df, _SOURCE_COLUMNS, "left").selectExpr(
            *_SOURCE_COLUMNS, *exprs
        )
