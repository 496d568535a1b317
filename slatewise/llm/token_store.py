"""Token ids stored in raw binary shards, with an index that looks up any document in a constant number of reads.

Each version of a store contains the following files. All numbers are little-endian.

- ``payload/<shard>.bin``: raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Concatenated in shard
  order, these files contain all documents sorted by key.
- ``index/<part>.mph``: the key count (64-bit), the displacements of the keys' minimal perfect hash, and one
  ``_INDEX_RECORD_DTYPE`` record per slot. A key's *fingerprint* determines its index partition and slot, and is stored
  so that lookups can reject unknown keys.
- ``keys/``: a Parquet table of the keys, which the index itself does not store.

A key consists of a ``doc_id`` and an ``occurrence``, the zero-based row number among rows with the same id (or a null
id). Tasks access the files through PyArrow, so the store must be on a file system it can open from every executor.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slatewise.filesystem import create_in_task, qualify_path, open_on_executor
from slatewise.llm.arrays import to_binary_array, slice_batches
from slatewise.llm.documents import map_slices, text_digest, select_texts
from slatewise.llm.perfect_hash import (
    bucket_count,
    get_buckets,
    find_displacements,
    get_slots,
)
from slatewise.llm.tokenizing import SharedEncoder
from slatewise.operators.ordered import add_row_index
from slatewise.sources.versions import VersionedFolder
from slatewise.workspace import materialize, scratch_scope

# ``offset`` and ``n_tokens`` are measured in tokens, not bytes.
_INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

# Byte ranges that start in the same block of this size are coalesced into one read.
_READ_BYTES = 1 << 20


def _read_ranges(
    file: pa.NativeFile, starts: np.ndarray, lengths: np.ndarray | int
) -> list[bytes]:
    ends = starts + lengths
    order = np.argsort(starts)
    chunks = [b""] * len(starts)
    for group in np.split(
        order, np.flatnonzero(np.diff(starts[order] // _READ_BYTES)) + 1
    ):
        read_start = starts[group[0]]
        data = file.read_at(ends[group].max() - read_start, read_start)
        for index in group:
            chunks[index] = data[starts[index] - read_start : ends[index] - read_start]
    return chunks


def _iter_run_slices(values: np.ndarray) -> Iterable[slice]:
    return (
        slice(*run)
        for run in pairwise([*np.flatnonzero(np.diff(values, prepend=-1)), len(values)])
    )


def _with_fingerprint_and_partition(keys: DataFrame, n_parts: int) -> DataFrame:
    """Add ``fingerprint`` and ``part``. XXH64 is injective on a long, so ids never collide within an occurrence."""
    fingerprint = F.xxhash64(
        F.col("occurrence").cast("long"), F.col("doc_id").cast("long")
    )
    return keys.withColumns(
        {
            "fingerprint": fingerprint,
            "part": F.shiftrightunsigned(fingerprint, 1) % n_parts,
        }
    )


@dataclass(frozen=True)
class TokenStore:
    """One version of a token store. ``shard_starts`` holds the global token offset of each shard."""

    location: str
    id_type: str
    n_parts: int
    shard_starts: list[int]

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the latest committed version under ``path``."""
        entry = VersionedFolder(spark, qualify_path(spark, path)).latest()
        if entry is None:
            raise FileNotFoundError(f"There is no token store in {path}")
        return cls(entry["location"], **entry["layout"])

    def _records(self, part: int, fingerprints: np.ndarray) -> np.ndarray:
        """Read the index record for each fingerprint. ``n_tokens`` is 0 if the slot belongs to another key."""
        with open_on_executor(f"{self.location}/index/{part:06d}.mph") as file:
            n_keys = int.from_bytes(file.read_at(8, 0), "little")
            if not n_keys:
                return np.zeros(len(fingerprints), _INDEX_RECORD_DTYPE)
            displacements = b"".join(
                _read_ranges(file, 8 + 4 * get_buckets(fingerprints, n_keys), 4)
            )
            slots = get_slots(fingerprints, np.frombuffer(displacements, "<i4"), n_keys)
            raw_records = _read_ranges(
                file,
                8 + 4 * bucket_count(n_keys) + _INDEX_RECORD_DTYPE.itemsize * slots,
                _INDEX_RECORD_DTYPE.itemsize,
            )
        records = np.frombuffer(bytearray().join(raw_records), _INDEX_RECORD_DTYPE)
        records["n_tokens"][records["fingerprint"] != fingerprints] = 0
        return records

    def _payloads(
        self, shard: int, offsets: np.ndarray, n_tokens: np.ndarray
    ) -> np.ndarray:
        itemsize = np.dtype(self.id_type).itemsize
        with open_on_executor(f"{self.location}/payload/{shard:06d}.bin") as file:
            payloads = _read_ranges(
                file, itemsize * offsets, itemsize * n_tokens.astype(np.int64)
            )
        return np.frombuffer(b"".join(payloads), self.id_type)

    def get(self, doc_id: int | None, occurrence: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or ``None`` if not found. Takes four small reads and does not use Spark."""
        fingerprint = 42
        for value in (occurrence, doc_id):
            if value is not None:
                fingerprint = xxh64_intdigest(
                    int(value).to_bytes(8, "little", signed=True), fingerprint
                )
        record = self._records(
            (fingerprint >> 1) % self.n_parts, np.array([fingerprint], np.uint64)
        )
        return (
            self._payloads(record["shard"][0], record["offset"], record["n_tokens"])
            if record["n_tokens"][0]
            else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema("doc_id long, occurrence long").parquet(
            f"{self.location}/keys"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the key, ``start``, ``n_tokens`` and ``ids`` for each row of ``keys`` that matches a stored document.

        ``keys`` has a ``doc_id`` column and an optional ``occurrence`` column, which defaults to 0. ``start`` is the
        document's global token offset, and ``ids`` holds little-endian 32-bit integers.
        """

        def lookup_records(batch: pa.RecordBatch) -> dict:
            parts = batch["part"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
            records = np.concatenate(
                [
                    self._records(parts[run][0], fingerprints[run])
                    for run in _iter_run_slices(parts)
                ]
            )
            return {
                name: records[name].astype(np.int64)
                for name in ("shard", "offset", "n_tokens")
            }

        def read_payloads(batch: pa.RecordBatch) -> dict:
            shards, offsets, n_tokens = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            ids = [
                self._payloads(shards[run][0], offsets[run], n_tokens[run])
                for run in _iter_run_slices(shards)
            ]
            uint32_ids = to_binary_array(
                np.concatenate(ids, dtype="<u4"), np.append(0, np.cumsum(n_tokens))
            )
            return {
                "start": np.array([self.shard_starts[shard] for shard in shards])
                + offsets,
                "ids": uint32_ids,
            }

        occurrence = F.col("occurrence") if "occurrence" in keys.columns else F.lit(0)
        keys = keys.select(
            F.col("doc_id").cast("long"), occurrence.cast("long").alias("occurrence")
        )
        # Partition lookups by file so that their reads can be coalesced. The rebalance hint splits skewed partitions.
        by_part = (
            _with_fingerprint_and_partition(keys, self.n_parts)
            .hint("rebalance", "part")
            .sortWithinPartitions("part")
        )
        key_schema = "doc_id long, occurrence long"
        doc_locations = map_slices(
            by_part,
            lookup_records,
            f"{key_schema}, shard long, offset long, n_tokens long",
            None,
        )
        by_shard = (
            doc_locations.filter("n_tokens > 0")
            .hint("rebalance", "shard")
            .sortWithinPartitions("shard", "offset")
        )
        return map_slices(
            by_shard,
            read_payloads,
            f"{key_schema}, start long, n_tokens long, ids binary",
            "n_tokens",
        )


def _write_payload(
    docs: DataFrame, location: str, encoder: SharedEncoder, end_id: int
) -> DataFrame:
    """Write one shard per key range, and return each document's shard, offset and token count."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with create_in_task(f"{location}/payload/{shard:06d}.bin") as file:
            for batch in slice_batches(batches, "text"):
                ids, offsets = encoder.local().encode(batch["text"], end_id)
                file.write(ids)
                doc_locations = {
                    "shard": np.full(len(batch), shard),
                    "offset": tokens_written + offsets[:-1],
                }
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        **doc_locations,
                        "n_tokens": np.diff(offsets),
                    }
                )
                tokens_written += len(ids)

    # The last two sort keys let range partitioning split a skewed id, even if its rows are exact duplicates.
    sort_keys = [F.asc_nulls_last("doc_id"), "digest", "origin"]
    texts = select_texts(docs, text_digest(), F.spark_partition_id().alias("origin"))
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    return sorted_texts.mapInArrow(
        write_shard, "doc_id long, shard long, offset long, n_tokens long"
    )


def _write_index(index_entries: DataFrame, location: str, n_parts: int) -> None:
    def write_partition(part: pa.Table, rows: pa.Table) -> pa.Table:
        records = np.zeros(len(rows), _INDEX_RECORD_DTYPE)
        keys = rows["fingerprint"].to_numpy().view(np.uint64)
        displacements = find_displacements(keys)
        slots = get_slots(keys, displacements[get_buckets(keys, len(keys))], len(keys))
        for name in _INDEX_RECORD_DTYPE.names:
            records[name][slots] = rows[name].to_numpy()
        with create_in_task(
            f"{location}/index/{part['part'][0].as_py():06d}.mph"
        ) as file:
            file.write(
                len(keys).to_bytes(8, "little")
                + displacements.tobytes()
                + records.tobytes()
            )
        return part

    parts = index_entries.sparkSession.range(n_parts).toDF("part").groupBy("part")
    parts.cogroup(
        _with_fingerprint_and_partition(index_entries, n_parts).groupBy("part")
    ).applyInArrow(write_partition, "part long").count()


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 1,
    part_keys: int = 500_000,
) -> TokenStore:
    """Encode each row's text, append ``end_id``, and publish the token ids as a new version of the store at ``path``.

    Null texts are treated as empty. Null ids sort last, and rows with the same id are ordered by a hash of their text.
    Writes one shard per shuffle partition and one index partition per roughly ``part_keys`` documents, with a minimum
    of 16 index partitions.
    """
    spark = docs.sparkSession
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file)

    def write_version(location: str) -> dict:
        with scratch_scope(spark):
            doc_locations, n_rows = materialize(
                _write_payload(docs, location, encoder, end_id)
            )
            index_entries, _ = materialize(
                add_row_index(
                    doc_locations, ["doc_id"], ["shard", "offset"], "occurrence"
                )
            )
            index_entries.select("doc_id", "occurrence").write.parquet(
                f"{location}/keys"
            )
            n_parts = max(16, n_rows // part_keys)
            _write_index(index_entries, location, n_parts)
            shards, sizes = (
                doc_locations.groupBy("shard").sum("n_tokens").toArrow().columns
            )
        starts = np.cumsum(
            np.bincount(shards.to_numpy() + 1, sizes.to_numpy()).astype(np.int64)
        )
        return {
            "layout": {
                "id_type": encoder.id_type.str,
                "n_parts": n_parts,
                "shard_starts": starts.tolist(),
            }
        }

    entry = VersionedFolder(spark, qualify_path(spark, path)).add(write_version)
    return TokenStore(entry["location"], **entry["layout"])
