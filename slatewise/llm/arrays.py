"""NumPy helpers for processing a task's Arrow batches in slices of bounded size."""

import gc
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Keep slices small: intermediate NumPy arrays take tens of times as much memory as the input text.
SLICE_SIZE = 2 << 20

_GC_FREEZE_THRESHOLD = 20_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def find_representative_indices(hashes: np.ndarray) -> np.ndarray:
    """Map equal hashes to the index of one representative occurrence, using a hash table to avoid a costly sort."""
    hashes, n_bits = (
        hashes.astype(np.uint64, copy=False) * 0x9E3779B97F4A7C15,
        len(hashes).bit_length() + 1,
    )
    slots = (hashes >> 64 - n_bits).view(np.int64)
    hash_table = np.empty(1 << n_bits, np.int32)
    hash_table[slots] = np.arange(len(hashes), dtype=np.int32)
    representatives = hash_table.take(slots).astype(np.int64)
    collisions = np.flatnonzero(hashes.take(representatives) != hashes)
    if len(collisions):
        representatives[collisions] = collisions[
            find_representative_indices(hashes[collisions])
        ]
    return representatives


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, which are in elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_python_lists(values: pa.Array) -> list[list]:
    """Convert a numeric list array without nulls to Python lists, several times faster than ``to_pylist``."""
    flat_values = values.flatten().to_numpy().tolist()
    return [
        flat_values[start:end]
        for start, end in pairwise(lengths_to_offsets(get_lengths(values)).tolist())
    ]


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the element count of each list, or the byte length of each string or binary. Nulls have length 0."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def freeze_worker_gc() -> None:
    """Exclude loaded libraries from post-task garbage collection, which would otherwise cost more than a short task."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices in which ``column`` totals at most ``max_size``, excluding the slice's last row.

    Strings are measured in bytes, lists in elements, and integers by their value.
    """
    freeze_worker_gc()
    for batch in batches:
        values = batch[column]
        row_sizes = (
            values.to_numpy()
            if pa.types.is_integer(values.type)
            else get_lengths(values)
        )
        slice_ids = lengths_to_offsets(row_sizes)[:-1] // max_size
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
            # Arrow's pool retains freed memory, which adds to NumPy's later allocations in a long-lived worker.
            pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by the integer ``key`` into about ``target_rows`` per batch, never splitting a key group."""
    freeze_worker_gc()
    remainder = []
    for batch in filter(len, batches):
        (combined,) = (
            pa.Table.from_batches([*remainder, batch]).combine_chunks().to_batches()
        )
        group_starts = np.flatnonzero(np.diff(combined[key].to_numpy())) + 1
        split_points = [
            0,
            *group_starts[
                np.flatnonzero(np.diff(group_starts // target_rows, prepend=0))
            ],
        ]
        yield from (
            combined.slice(start, end - start) for start, end in pairwise(split_points)
        )
        remainder = [combined.slice(split_points[-1])]
        pa.default_memory_pool().release_unused()
    yield from remainder
