"""Replay a request log under a sliding-window rate limit on each client's accepted requests.

Rejected requests do not count against the limit, so each decision depends on the earlier ones and cannot be expressed
as a window frame. The replay runs in NumPy over sorted partitions; its only state is the last ``limit`` accepted times.

A hot client is split into chunks that run in parallel, each seeded with the accepted times just before it. An idle gap
of a full window resets the limiter, so this initial state depends only on the *burst* of requests since the last such
gap. A pre-pass computes it from timestamp arrays alone, skipping from one accepted request to the next, for all bursts
in parallel. Only a burst that spans very many chunks needs multiple sequential passes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from slatewise.functions.numeric import holds
from slatewise.operators.frames import union_all
from slatewise.operators.keyed import lookup
from slatewise.operators.ordered import CHUNK_COL, OrderedGroups
from slatewise.workspace import materialize, materialize_measured, size_limit

_ROWS_PER_BATCH = 1_024
_BURST_KEYS = ("client", "burst")


def _to_epoch_micros(timestamp_col: str) -> Column:
    since_epoch = F.col(timestamp_col).cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return (since_epoch.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def _find_accepted_indices(
    timestamps: np.ndarray, slot_times: np.ndarray, window: int
) -> np.ndarray:
    """Return the indices of accepted requests in sorted ``timestamps``, given the prior accepted ``slot_times``.

    The limiter has one slot per allowed request. The next accepted request is the first one after the previous
    acceptance for which the oldest slot has expired, so each iteration resolves up to one request per slot.
    """
    accepted_indices = []
    start = 0
    offsets = np.arange(len(slot_times))
    while start < len(timestamps):
        earliest = np.maximum(
            np.searchsorted(timestamps, slot_times + window) - offsets, start
        )
        candidates = np.maximum.accumulate(earliest) + offsets
        accepted_indices.append(candidates[candidates < len(timestamps)])
        slot_times = timestamps[accepted_indices[-1]]
        start = candidates[-1] + 1
    return np.concatenate(accepted_indices)


@dataclass(frozen=True)
class RateLimit:
    """A limit of at most ``limit`` accepted requests per client in any sliding window of ``window_seconds``."""

    limit: int = 100
    window_seconds: int = 60

    def __post_init__(self) -> None:
        if self.limit < 1 or self.window_seconds < 1:
            raise ValueError("The limit and its window must be positive")

    def judge(self, requests_df: DataFrame) -> DataFrame:
        """Add ``recent_accepted`` and ``accepted`` to distinct rows of ``request_id``, ``client``, ``received_at``."""
        limit = self.limit
        window = self.window_seconds * 1_000_000
        timestamped_df = requests_df.withColumn(
            "_time", _to_epoch_micros("received_at")
        )
        groups = OrderedGroups(timestamped_df, ["client"], ["_time", "request_id"])
        seeded_df = (
            union_all([groups.rows, self._inherited(groups)])
            if groups.any_hot
            else groups.rows
        )

        def replay_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slot_times = np.full(limit, -window)
            for batch in filter(len, batches):
                timestamps = batch["_gap"].to_numpy().cumsum()
                accepted_indices = _find_accepted_indices(
                    timestamps, slot_times, window
                )
                accepted_times = np.concatenate(
                    [slot_times, timestamps[accepted_indices]]
                )
                prior_counts = limit + np.searchsorted(
                    accepted_indices, np.arange(len(timestamps))
                )
                recent_counts = prior_counts - np.searchsorted(
                    accepted_times, timestamps - window, side="right"
                )
                slot_times = accepted_times[-limit:] - timestamps[-1]
                yield batch.drop_columns("_gap").append_column(
                    "recent_accepted", pa.array(recent_counts, pa.int32())
                )

        # A full-window gap resets the limiter. Each client starts with one, so a partition replays as a single series.
        gap = F.least(
            F.col("_time") - F.lag("_time").over(groups.window), F.lit(window)
        )
        sorted_df = seeded_df.withColumn("_gap", gap).sortWithinPartitions(
            *groups.partition, *groups.order
        )
        schema = requests_df.schema.toNullable().add("recent_accepted", "integer")
        replayed_df = sorted_df.select(*requests_df.columns, "_gap").mapInArrow(
            replay_partition, schema
        )
        return replayed_df.where(F.col("request_id").isNotNull()).withColumn(
            "accepted", F.col("recent_accepted") < limit
        )

    def _relay(self, packed_df: DataFrame) -> DataFrame:
        """Replay each burst's timestamp arrays, emitting each chunk's final state as the next chunk's initial state."""
        limit = self.limit
        window = self.window_seconds * 1_000_000
        schema = packed_df.select(*_BURST_KEYS, CHUNK_COL, "times").schema.toNullable()
        arrow_schema = to_arrow_schema(schema)

        def propagate_state(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(
                    *[key.to_pylist() for key in batch.columns[:3]], batch[3]
                )
            )
            for (client, burst_id), burst_rows in groupby(rows, itemgetter(0, 1)):
                slot_times = np.full(limit, np.iinfo(np.int64).min)
                for chunk_id, chunk_rows in groupby(burst_rows, itemgetter(2)):
                    for timestamps in (
                        times.values.to_numpy() for *_, times in chunk_rows
                    ):
                        slot_times = np.concatenate(
                            [
                                slot_times,
                                timestamps[
                                    _find_accepted_indices(
                                        timestamps, slot_times, window
                                    )
                                ],
                            ]
                        )[-limit:]
                    unexpired_times = slot_times[slot_times > timestamps[-1] - window]
                    yield pa.record_batch(
                        [[client], [burst_id], [chunk_id + 1], [unexpired_times]],
                        schema=arrow_schema,
                    )

        sorted_df = packed_df.repartition(*_BURST_KEYS).sortWithinPartitions(
            *_BURST_KEYS, CHUNK_COL, "pack"
        )
        return sorted_df.select(*schema.names).mapInArrow(propagate_state, schema)

    def _bursts(self, groups: OrderedGroups) -> DataFrame:
        """Find the last burst in each hot chunk.

        ``burst`` is the ID of the burst's first chunk, and ``since`` is its first timestamp within the current chunk.
        """
        timestamp = F.col("_time")
        window = self.window_seconds * 1_000_000
        burst_start = F.when(
            ~holds(timestamp - F.lag(timestamp).over(groups.window) < window), timestamp
        )
        chunks_df = (
            groups.hot_rows.withColumn("resumed", burst_start)
            .groupBy(*groups.partition)
            .agg(
                F.min(timestamp).alias("first"),
                F.max(timestamp).alias("last"),
                F.max("resumed").alias("since"),
            )
        )
        client_window = Window.partitionBy("client").orderBy(CHUNK_COL)
        continues_burst = (F.col("since") == F.col("first")) & (
            F.col("first") - F.lag("last").over(client_window) < window
        )
        flagged_df = chunks_df.withColumn(
            "opens", F.when(~holds(continues_burst), F.col(CHUNK_COL))
        )
        return flagged_df.select(
            *groups.partition,
            "since",
            F.max("opens").over(client_window).alias("burst"),
        )

    def _inherited(self, groups: OrderedGroups) -> DataFrame:
        """Return seed rows for each hot chunk: the last accepted times before it, with no request ID, to replay first."""
        chunks_per_pass = size_limit(groups.rows.sparkSession, "relayPieces")
        bucket_columns = {
            "leg": F.floor((F.col(CHUNK_COL) - F.col("burst")) / chunks_per_pass),
            "pack": F.floor(F.row_number().over(groups.window) / _ROWS_PER_BATCH),
        }
        packed_df, metrics = materialize_measured(
            lookup(groups.hot_rows, F.broadcast(self._bursts(groups)), groups.partition)
            .where(F.col("_time") >= F.col("since"))
            .withColumns(bucket_columns)
            .groupBy(*_BURST_KEYS, CHUNK_COL, *bucket_columns)
            .agg(F.sort_array(F.collect_list("_time")).alias("times")),
            last=F.max("leg"),
        )
        state_dfs = []
        for pass_index in range(metrics["last"] + 1):
            pass_df = packed_df.where(F.col("leg") == pass_index)
            if state_dfs:
                initial_state_df = lookup(
                    state_dfs[-1],
                    pass_df.where("pack = 0"),
                    [*_BURST_KEYS, CHUNK_COL],
                    "semi",
                )
                pass_df = union_all(
                    [initial_state_df.withColumn("pack", F.lit(-1)), pass_df]
                )
            state_dfs.append(materialize(self._relay(pass_df))[0])
        return union_all(state_dfs).select(
            *groups.partition, F.explode("times").alias("_time")
        )
