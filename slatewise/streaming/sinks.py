"""Parquet sinks with exactly-once micro-batch writes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from slatewise.operators.frames import create_literal_df
from slatewise.operators.keyed import last_per_key
from slatewise.sources.versions import VersionedFolder
from slatewise.workspace import scratch_scope, write_measured

_BATCH_ID_COLUMN = "_batch_id"


def start_foreach_batch(
    stream: DataFrame,
    output_dir: str,
    handler: Callable[[DataFrame, int], None],
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch and cleans up any scratch tables it writes.

    A stateful query commits state only as its rows are consumed, so ``handler`` must read the full batch exactly once.
    """

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(handle_with_cleanup).start()


class AppendTable:
    """An append-only table with one version per batch. Batches replayed after a restart are skipped by batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._folder = VersionedFolder(spark, path, sole_writer=True)

    def last_batch(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        latest = self._folder.latest()
        return latest["batch_id"] if latest else -1

    def holds(self, batch_id: int) -> bool:
        """Return whether this batch has already been committed."""
        return self.last_batch() >= batch_id

    def _add(self, df: DataFrame, **metadata) -> None:
        output_df = df.select(*self.schema.names)
        self._folder.add(
            lambda location: write_measured(output_df, location, n_rows=F.count("*"))
            | metadata
        )

    def _scan(self, versions: Sequence[str]) -> DataFrame:
        if not versions:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder.location, versions)
        )

    def _store(self, df: DataFrame, batch_id: int) -> None:
        self._add(df, batch_id=batch_id, rows_before=self.rows_written())

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. A replayed batch goes to the noop sink so streaming state is still committed."""
        if self.holds(batch_id):
            df.write.format("noop").mode("append").save()
        else:
            self._store(df, batch_id)

    def rows_written(self) -> int:
        """Return the total row count of all appended batches from metadata, without scanning the data."""
        latest = self._folder.latest()
        return latest.get("rows_before", 0) + latest["n_rows"] if latest else 0

    def read(self) -> DataFrame:
        return self._scan(self._folder.versions())


class UpsertTable(AppendTable):
    """A merge-on-read table that keeps the latest row per key by ``order``, breaking ties by batch id.

    Each batch writes only its changed rows, one per key, as a new layer. At ``max_layers``, a write also compacts the
    newest layers, stopping at the first much larger one, so large old layers are rarely rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        max_layers: int = 32,
    ):
        super().__init__(spark, path, schema)
        self.schema = self.schema.add(_BATCH_ID_COLUMN, "long")
        self._keys = keys
        self._order = [*order, _BATCH_ID_COLUMN]
        self._max_layers = max_layers

    def _layers(self) -> dict[str, int]:
        """Return the row count of each active version, oldest first."""
        latest = self._folder.latest()
        return (
            latest["beneath"] | {latest["version"]: latest["n_rows"]} if latest else {}
        )

    def _store(self, df: DataFrame, batch_id: int) -> None:
        updates = df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id).cast("long"))
        layers = self._layers()
        to_compact = {}
        for version, n_rows in reversed(list(layers.items())):
            if len(layers) < self._max_layers and (
                not to_compact or n_rows > 2 * sum(to_compact.values())
            ):
                break
            to_compact[version] = layers.pop(version)
        if to_compact:
            updates = last_per_key(
                updates.unionByName(self._scan(list(to_compact))),
                self._keys,
                self._order,
            )
        self._add(updates, batch_id=batch_id, beneath=layers)

    def read(self) -> DataFrame:
        layers = list(self._layers())
        df = self._scan(layers)
        return (
            last_per_key(df, self._keys, self._order) if len(layers) > 1 else df
        ).drop(_BATCH_ID_COLUMN)
