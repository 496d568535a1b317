"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009).

Maps n distinct 64-bit keys to the slots 0 to n - 1. Keys are hashed into buckets of about two, and each bucket stores
one 32-bit *displacement*: the seed under which its keys hash to free slots or, for a single-key bucket, the bitwise
complement of that key's slot.
"""

from itertools import count

import numpy as np

from slatewise.llm.arrays import splitmix64, lengths_to_offsets


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def get_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (splitmix64(keys) % bucket_count(n_keys)).astype(np.int64)


def get_slots(keys: np.ndarray, displacements: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's displacement. An unknown key maps to another key's slot."""
    hashed = splitmix64(keys ^ splitmix64(displacements.astype(np.uint64))) % n_keys
    return np.where(displacements < 0, ~displacements, hashed.astype(np.int64))


def find_displacements(keys: np.ndarray) -> np.ndarray:
    """Compute the displacement of every bucket. The largest buckets are placed first, while most slots are free."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("The keys of a perfect hash must be distinct")
    buckets = get_buckets(keys, len(keys))
    sizes = np.bincount(buckets, minlength=bucket_count(len(keys)))
    keys_by_bucket = keys[np.argsort(buckets)]
    displacements = np.zeros(len(sizes), "<i4")
    occupied = np.zeros(len(keys), bool)
    offsets = lengths_to_offsets(sizes)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        seeds = count(1)
        while len(pending):
            displacements[pending] = next(seeds)
            bucket_keys = keys_by_bucket[offsets[pending, None] + np.arange(size)]
            slots = get_slots(bucket_keys, displacements[pending, None], len(keys))
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            collision_free = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[collision_free]], pending = True, pending[~collision_free]
    displacements[sizes == 1] = ~np.flatnonzero(~occupied)
    return displacements
