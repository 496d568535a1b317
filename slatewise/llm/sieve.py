"""Detect repeated hashes at scale without creating a Spark row per hash.

Every step compares only part of a hash, so false positives may reach the exact join, but there are no false negatives.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    find_representative_indices,
)
from slatewise.llm.buckets import hash_to_bucket

PACKED_SCHEMA = (
    "bucket long, marks binary, numbers binary, positions binary, kinds binary"
)
_PACKED_DTYPES = {
    "marks": np.int32,
    "numbers": np.int64,
    "positions": np.int32,
    "kinds": np.uint8,
}

# Occurrence kinds: only a source for later occurrences, a query for an earlier one, or an already confirmed repeat.
_WITNESS, _ASKING, _ANSWERED = range(3)

_BITS_PER_FINGERPRINT = 32
_MAX_FILTER_BITS = 1 << 27

# Maximum number of 64-bit rows that ``approx_semi_join`` broadcasts.
_KEY_FILTER_SLOTS = 1 << 17


def _has_earlier_occurrence(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return whether each hash also occurs with a lower text id."""
    representatives = find_representative_indices(hashes)
    min_ids = text_ids.copy()
    duplicates = np.flatnonzero(representatives != np.arange(len(representatives)))
    representatives = representatives[duplicates]
    has_earlier = np.zeros(len(hashes), bool)
    np.minimum.at(min_ids, representatives, text_ids[duplicates])
    has_earlier[duplicates], has_earlier[representatives] = (
        text_ids[duplicates] > min_ids[representatives],
        text_ids[representatives] > min_ids[representatives],
    )
    return has_earlier


def pack(
    hashes: np.ndarray,
    text_ids: np.ndarray,
    positions: np.ndarray,
    is_query: np.ndarray,
    n_buckets: int,
) -> dict:
    """Pack hash occurrences, located by ``text_ids`` and ``positions``, into one ``PACKED_SCHEMA`` row per bucket.

    Repeats of an earlier text in the same input are resolved here and spread evenly over the buckets, so a frequent
    hash does not cause skew.
    """
    is_repeat = _has_earlier_occurrence(hashes, text_ids)
    buckets = hash_to_bucket(hashes, n_buckets)
    repeats = np.flatnonzero(is_repeat)
    kinds = np.where(is_query, np.uint8(_ASKING), np.uint8(_WITNESS))
    buckets[repeats], kinds[repeats] = repeats % n_buckets, _ANSWERED
    indices = np.flatnonzero(is_query | ~is_repeat)
    sizes, indices = (
        np.bincount(buckets[indices]),
        indices[np.argsort(buckets[indices], kind="stable")],
    )
    columns = zip(_PACKED_DTYPES.items(), (hashes, text_ids, positions, kinds))
    offsets = lengths_to_offsets(sizes[sizes > 0])
    packed = {
        name: to_binary_array(values.astype(dtype, copy=False).take(indices), offsets)
        for (name, dtype), values in columns
    }
    return packed | {"bucket": np.flatnonzero(sizes)}


def find_repeated_occurrences(packed_df: DataFrame) -> DataFrame:
    """Return the ``number``, ``position`` and 32-bit hash (``mark``) of each query found in a lower-numbered text."""

    def find_repeats_in_bucket(bucket: pa.Table) -> pa.Table:
        hashes, text_ids, positions, kinds = (
            get_bytes_and_offsets(bucket[name].combine_chunks())[0].view(dtype)
            for name, dtype in _PACKED_DTYPES.items()
        )
        is_repeat = (kinds == _ANSWERED) | (
            (kinds == _ASKING) & _has_earlier_occurrence(hashes, text_ids)
        )
        return pa.table(
            {
                "number": text_ids[is_repeat],
                "position": positions[is_repeat],
                "mark": hashes[is_repeat],
            }
        )

    return packed_df.groupBy("bucket").applyInArrow(
        find_repeats_in_bucket, "number long, position int, mark int"
    )


def build_membership_filter(
    hashes_df: DataFrame, n_rows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a predicate for use in tasks that accepts every hash whose ``mark`` is in ``hashes_df``.

    It is backed by a broadcast bitmap of at most 16 MB, sized from the table's row count ``n_rows``.
    """
    mask = (
        min(1 << max(_BITS_PER_FINGERPRINT * n_rows, 64).bit_length(), _MAX_FILTER_BITS)
        - 1
    )
    slot = F.expr(f"shiftright(mark & {mask}, 6)").alias("cell")
    nonzero_slots = (
        hashes_df.groupBy(slot)
        .agg(F.expr("bit_or(shiftleft(1L, mark & 63))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros((mask + 1) // 64, np.int64)
    bitmap[nonzero_slots["cell"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    broadcast_bitmap = hashes_df.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & mask
        return (
            broadcast_bitmap.value.take(bit_indices >> 6) >> (bit_indices & 63)
        ) & 1 == 1

    return might_contain


def approx_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are in ``keys_df``, plus possible false positives.

    ``df`` is never shuffled, regardless of the size of ``keys_df``.
    """
    slot = F.pmod(F.shiftright(F.xxhash64(*keys), 6), _KEY_FILTER_SLOTS)
    bit = F.pmod(F.xxhash64(*keys), 64).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap_df = keys_df.groupBy(slot.alias("_cell")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        (slot == F.col("_cell")) & (F.bit_get("_bits", bit) == 1),
        "semi",
    )
