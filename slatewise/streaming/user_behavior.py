"""Incrementally update per-user behavior features from a stream of entries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from slatewise.operators.features.users import aggregate_user_behavior
from slatewise.streaming.sinks import UpsertTable, start_foreach_batch


class LiveUserBehavior:
    """Keeps a few running statistical moments per user as state. Each batch upserts only the users it changed."""

    def __init__(self, entries: DataFrame, output_dir: str):
        deduplicated_df = entries.select(
            "entry_id", "user_id", "total_score", "payout"
        ).dropDuplicates(["entry_id"])
        self._features = aggregate_user_behavior(deduplicated_df)
        self._folder = output_dir
        self._table = UpsertTable(
            entries.sparkSession,
            f"{output_dir}/features",
            self._features.schema,
            ["user_id"],
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            self._features, self._folder, self._table.write, every, mode="update"
        )

    def features(self) -> DataFrame:
        """Return the current features for every user seen so far."""
        return self._table.read()
