"""Prune seed occurrences that cannot share a passage with any other, without pairwise comparisons.

A *sketch* has one nonzero byte per word of a text. An occurrence is kept if its partners collectively contain enough of
its surrounding word n-grams to form a passage. Hash collisions can only add matches, so no passage is lost.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm.arrays import (
    get_bytes_and_offsets,
    get_lengths,
    splitmix64,
    lengths_to_offsets,
    ranges,
    find_representative_indices,
    slice_batches,
)
from slatewise.llm.buckets import (
    BUCKETED_SCHEMA,
    DOCUMENT_FIELDS,
    LOCATION_FIELDS,
    to_records,
    hash_to_bucket,
    partition_records,
    map_buckets,
    get_location_columns,
    get_sort_keys,
)
from slatewise.llm.documents import map_slices
from slatewise.llm.scratch import keeps_only_its_result
from slatewise.llm.sieve import approx_semi_join

# Occurrence states. Every occurrence is a source for later ones, and SERVES means source only. The others are also
# queries for an earlier source, either inside a run of seeds (FOLLOWS) or at its start (OPENS).
SERVES, FOLLOWS, OPENS = range(3)
OCCURRENCE_DTYPE = np.dtype(
    [("seed", "i8"), ("position", "i4"), ("before", "i4"), ("state", "i1")]
)

# Disk budget for one shuffle of contexts, in bytes per word of the corpus.
SHUFFLED_WORD_BYTES = 8

# Occurrences of a common seed are split into groups of about this size, and each pair of groups is compared in a task.
_GROUP_SKETCHES = 4_096

# Maximum number of common seeds sent to tasks. Any other seed has at most 1 / _MAX_COMMON_SEEDS of the occurrences
# and forms a single group.
_MAX_COMMON_SEEDS = 50_000

_SHUFFLE_FLOOR_BYTES = 64 << 20
_BUCKET_BYTES = 8 << 20
_DEALT_AT_ONCE, _TESTED_AT_ONCE = 32_768, 256

# N-gram size and convergence threshold. Each iteration leaves fewer partners, which makes the next one stricter, so a
# comparison group is filtered repeatedly until an iteration retains more than this fraction of it.
_RUN_WORDS, _SETTLED_SHARE = 3, 0.85


class PassageLimits(NamedTuple):
    """Passage matching thresholds, and how many words a passage can extend from its seed (``reach``)."""

    min_words: int
    min_identity: float
    reach: int

    @property
    def member(self) -> np.dtype:
        """Record dtype for an occurrence in one comparison group (``meeting``), with its surrounding sketch."""
        fields = [
            ("meeting", "u8"),
            ("seed", "i8"),
            ("before", "i4"),
            ("state", "i1"),
            ("serves", "?"),
        ]
        return np.dtype([*fields, *LOCATION_FIELDS, ("sketch", "u1", 2 * self.reach)])


def _has_dense_region(hits: np.ndarray, limits: PassageLimits) -> np.ndarray:
    """Return whether each row has a span through its midpoint with enough n-gram hits to form a passage."""
    min_hit_rate = 1 - _RUN_WORDS * (1 - limits.min_identity)
    min_ngrams = limits.min_words - _RUN_WORDS + 1
    min_hits = min_hit_rate * limits.min_words - _RUN_WORDS + 1 - 1e-2
    if min_hits <= 0:
        return np.ones(len(hits), bool)
    is_dense = np.bitwise_count(np.packbits(hits, axis=1)).sum(axis=1) >= min_hits
    excess_hits = np.zeros((np.count_nonzero(is_dense), hits.shape[1] + 1), np.float32)
    excess_hits[:, 1:] = np.cumsum(
        hits[is_dense], axis=1, dtype=np.min_scalar_type(hits.shape[1])
    )
    excess_hits -= (min_hit_rate * np.arange(excess_hits.shape[1])).astype(np.float32)

    # A span that starts before ``low`` may end anywhere after the midpoint, and vice versa for one ending past ``high``.
    low = limits.reach - min_ngrams
    middle = limits.reach
    high = limits.reach + min_ngrams
    starts = excess_hits[:, low : middle + 1].copy()
    ends = excess_hits[:, middle : high + 1].copy()
    starts[:, 0], ends[:, -1] = excess_hits[:, : low + 1].min(axis=1), excess_hits[
        :, high:
    ].max(axis=1)
    is_dense[is_dense] = (ends - np.minimum.accumulate(starts, axis=1)).max(
        axis=1
    ) >= min_hits - min_hit_rate * min_ngrams
    return is_dense


def _hash_ngrams_to_slots(
    members: np.ndarray, rows: np.ndarray, n_bits: int, salt: int
) -> np.ndarray:
    """Hash each n-gram in the sketches of ``rows``, together with its side of the seed and its comparison group."""
    sketches = members["sketch"][rows]
    flat = np.append(sketches, np.zeros(_RUN_WORDS, np.uint8)).astype(np.uint32)
    keys = flat[: sketches.size].reshape(sketches.shape).copy()
    keys[:, keys.shape[1] // 2 :] |= 256
    for offset in range(1, _RUN_WORDS):
        keys <<= 8
        keys |= flat[offset : offset + keys.size].reshape(keys.shape)
    keys ^= members["meeting"][rows].astype(np.uint32)[:, None]
    keys *= np.uint32(pow(0x9E3779B1, salt, 1 << 32))
    keys >>= 32 - n_bits
    return keys.ravel().astype(np.intp)


def _has_candidate_partners(
    members: np.ndarray,
    ranks: np.ndarray,
    rows: np.ndarray,
    partners: np.ndarray,
    salt: int,
    limits: PassageLimits,
) -> np.ndarray:
    """Return whether each of ``rows`` may share enough n-grams with the union of its higher-ranked ``partners``."""
    width, results = 2 * limits.reach, []
    n_bits = min((12 * width * len(partners)).bit_length(), 24)
    max_ranks = np.zeros(1 << n_bits, ranks.dtype)
    partners = partners[np.argsort(ranks[partners], kind="stable")]
    for chunk in np.array_split(partners, len(partners) // _TESTED_AT_ONCE + 1):
        max_ranks[_hash_ngrams_to_slots(members, chunk, n_bits, salt)] = np.repeat(
            ranks[chunk], width
        )
    for chunk in np.array_split(rows, len(rows) // _TESTED_AT_ONCE + 1):
        hits = (
            max_ranks[_hash_ngrams_to_slots(members, chunk, n_bits, salt)].reshape(
                -1, width
            )
            > ranks[chunk, None]
        )
        results.append(
            _has_dense_region(hits & (members["sketch"][chunk] != 0), limits)
        )
    return np.concatenate(results)


def _has_different_left_context(
    own: np.ndarray, own_words: np.ndarray, other: np.ndarray, other_words: np.ndarray
) -> np.ndarray:
    """Return whether each comparison group id in ``own`` appears in ``other`` with a different word before the seed."""
    sample_word = np.zeros(max(own.max(initial=0), other.max(initial=0)) + 1, np.int64)
    sample_word[other] = other_words
    return np.isin(own, other[other_words != sample_word[other]]) | (
        np.isin(own, other) & (own_words != sample_word[own])
    )


def _filter_group_members(members: np.ndarray, limits: PassageLimits) -> dict:
    doc_keys = get_sort_keys(members, DOCUMENT_FIELDS)
    order = np.lexsort(doc_keys)
    ranks = np.zeros(len(members), np.min_scalar_type(len(members)))
    ranks[order] = lengths_to_offsets(
        np.any([np.diff(key[order]) != 0 for key in doc_keys], axis=0)
    )
    group_ids = find_representative_indices(members["meeting"])
    is_query = members["state"] != SERVES
    is_source = members["serves"].copy()

    # Inside a run of seeds, sources with the same preceding word were already checked for an earlier seed.
    prev_words = members["before"].astype(np.int64)
    sources = (is_source, prev_words, ranks)
    queries = (
        is_query,
        np.where(members["state"] == OPENS, 1 << 32, prev_words),
        ~ranks,
    )
    remaining, salt = np.argsort(group_ids), 1
    while len(remaining):
        sizes = np.bincount(
            group_ids[remaining], is_query[remaining].astype(int) + is_source[remaining]
        )
        for (has_role, words, role_ranks), (is_partner, partner_words, _) in (
            sources,
            queries,
        ), (queries, sources):
            rows, partners = (
                remaining[has_role[remaining]],
                remaining[is_partner[remaining]],
            )
            has_role[rows] = False
            rows = rows[
                _has_different_left_context(
                    group_ids[rows],
                    words[rows],
                    group_ids[partners],
                    partner_words[partners],
                )
            ]
            partners = partners[
                _has_different_left_context(
                    group_ids[partners],
                    partner_words[partners],
                    group_ids[rows],
                    words[rows],
                )
            ]
            boundaries = np.unique(group_ids[partners[::_TESTED_AT_ONCE]])
            chunks = (
                np.split(side, np.searchsorted(group_ids[side], boundaries))[1:]
                for side in (rows, partners)
            )
            for row_chunk, partner_chunk in zip(*chunks):
                has_role[row_chunk] = _has_candidate_partners(
                    members, role_ranks, row_chunk, partner_chunk, salt, limits
                )
        has_shrunk = (
            np.bincount(
                group_ids[remaining],
                is_query[remaining].astype(int) + is_source[remaining],
            )
            <= _SETTLED_SHARE * sizes
        )
        remaining = remaining[
            has_shrunk[group_ids[remaining]]
            & (is_query[remaining] | is_source[remaining])
        ]
        salt = salt + 1
    remaining = np.flatnonzero(is_query | is_source)
    candidates = members.take(remaining)
    is_run_start = pa.array(candidates["state"] == OPENS, mask=~is_query[remaining])
    return get_location_columns(candidates) | {
        "seed": candidates["seed"].copy(),
        "before": candidates["before"].copy(),
        "opens": is_run_start,
    }


def _extract_occurrences(batch: pa.RecordBatch) -> dict:
    records = get_bytes_and_offsets(batch["occurrences"])[0].view(OCCURRENCE_DTYPE)
    return {name: records[name].copy() for name in OCCURRENCE_DTYPE.names}


def _collect_common_seed_stats(sketched: DataFrame, frequent_seeds: DataFrame) -> dict:
    """Collect each common seed's most frequent preceding word (``usual``) and counts per role, sorted by ``seed``."""
    occurrences = map_slices(
        sketched.select("occurrences"),
        _extract_occurrences,
        "seed long, before int, state byte",
        "occurrences",
    )
    count_exprs = F.expr("count(*) n"), F.expr(f"count_if(state != {SERVES}) n_asking")
    by_prev_word = approx_semi_join(occurrences, frequent_seeds, ["seed"]).groupBy(
        "seed", "before"
    )
    by_prev_word = by_prev_word.agg(
        *count_exprs, F.expr(f"count_if(state = {FOLLOWS}) n_following")
    )
    total_exprs = (
        "sum(n) n_sources",
        "sum(n_asking) n_asking",
        "max(struct(n, before, n_following)) way",
    )
    common = (
        by_prev_word.groupBy("seed")
        .agg(*map(F.expr, total_exprs))
        .filter(F.col("n_sources") > _GROUP_SKETCHES)
    )
    size_exprs = (
        "n_sources",
        "n_sources - way.n n_unusual",
        "way.n_following",
        "n_asking - way.n_following n_open",
    )
    common = common.selectExpr("seed", "way.before usual", *size_exprs).orderBy(
        F.desc("n_sources"), "seed"
    )
    table = common.limit(_MAX_COMMON_SEEDS).toArrow().sort_by("seed")
    return {name: table[name].to_numpy() for name in table.column_names}


def _count_groups(sizes: np.ndarray) -> np.ndarray:
    return -(-sizes // _GROUP_SKETCHES)


def _assign_comparison_groups(
    found: dict, draws: np.ndarray, common: dict, turn: int, n_turns: int
) -> Iterator[tuple]:
    """Yield occurrence indices with their comparison group ids, states and source flags for shuffle pass ``turn``.

    All occurrences of a rare seed share one comparison group. For a common seed, queries that continue a run after its
    most frequent preceding word only need the sources with a different preceding word. Other queries need all sources.
    """
    seeds = found["seed"]
    states = found["state"]
    is_common = np.isin(found["seed"], common["seed"])
    rare_rows = np.flatnonzero(~is_common & (seeds % n_turns == turn))
    yield rare_rows, splitmix64(seeds[rare_rows].view(np.uint64)), states[
        rare_rows
    ], np.ones(len(rare_rows), bool)

    common_rows = np.flatnonzero(is_common)
    seed_idx = np.searchsorted(common["seed"], seeds[common_rows])
    has_usual_word = found["before"][common_rows] == common["usual"][seed_idx]
    is_continuation = has_usual_word & (states[common_rows] == FOLLOWS)
    roles = (
        (
            ~is_continuation & (states[common_rows] != SERVES),
            1,
            False,
            "n_open",
            "n_sources",
        ),
        (np.ones(len(common_rows), bool), 1, True, "n_sources", "n_open"),
        (is_continuation, 2, False, "n_following", "n_unusual"),
        (~has_usual_word, 2, True, "n_unusual", "n_following"),
    )
    for has_role, comparison_type, is_source, own_count_key, other_count_key in roles:
        rows = common_rows[has_role]
        role_seed_idx = seed_idx[has_role]
        own_groups = draws[rows] % common[own_count_key][role_seed_idx]
        first_partner = (turn - seeds[rows] % n_turns - own_groups) % n_turns
        n_copies = -(
            (first_partner - common[other_count_key][role_seed_idx]) // n_turns
        )
        partner_groups = np.repeat(first_partner, n_copies) + n_turns * ranges(
            np.zeros_like(n_copies), n_copies
        )
        rows = np.repeat(rows, n_copies)
        own_groups = np.repeat(own_groups, n_copies)
        pair_keys = (
            (own_groups << 32) + (partner_groups << 2)
            if is_source
            else (partner_groups << 32) + (own_groups << 2)
        )
        group_ids = splitmix64(
            (seeds[rows] ^ (pair_keys + comparison_type)).view(np.uint64)
        )
        yield rows, group_ids, np.where(is_source, SERVES, states[rows]), np.full(
            len(rows), is_source
        )


@keeps_only_its_result
def _run_group_comparisons(
    sketched: DataFrame, seats: partial, n_buckets: int, limits: PassageLimits
) -> DataFrame:
    def partition_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "occurrences", 1 << 20):
            padded = pc.binary_join_element_wise(
                batch["sketch"], bytes(limits.reach), b""
            )
            occurrences, (sketches, offsets) = _extract_occurrences(
                batch
            ), get_bytes_and_offsets(padded)
            doc_idx = np.repeat(
                np.arange(len(batch)),
                get_lengths(batch["occurrences"]) // OCCURRENCE_DTYPE.itemsize,
            )
            doc_hashes = splitmix64(
                batch["doc_id"].fill_null(0).to_numpy().view(np.uint64)
            ).view(np.int64)
            location_keys = (doc_hashes + batch["digest"].to_numpy())[
                doc_idx
            ] + occurrences["position"]
            location_hashes = splitmix64(location_keys.view(np.uint64)).view(np.int64)
            windows = sliding_window_view(
                np.pad(sketches, limits.reach), 2 * limits.reach
            )
            assignments = [
                np.concatenate(parts)
                for parts in zip(*seats(occurrences, location_hashes))
            ]
            for start in range(0, len(assignments[0]), _DEALT_AT_ONCE):
                indices, group_ids, states, is_source = (
                    values[start : start + _DEALT_AT_ONCE] for values in assignments
                )
                columns = {
                    name: values[indices] for name, values in occurrences.items()
                }
                columns |= {
                    name: batch[name].take(doc_idx[indices])
                    for name in ("doc_id", "digest")
                }
                columns |= {"meeting": group_ids, "state": states, "serves": is_source}
                columns["sketch"] = windows[
                    offsets[doc_idx[indices]] + columns["position"]
                ]
                yield pa.record_batch(
                    partition_records(
                        to_records(columns, limits.member),
                        hash_to_bucket(group_ids, n_buckets),
                    )
                )

    bucketed = sketched.select("doc_id", "digest", "sketch", "occurrences").mapInArrow(
        partition_members, BUCKETED_SCHEMA
    )
    schema = (
        "seed long, doc_id long, digest int, position int, before int, opens boolean"
    )
    return map_buckets(
        bucketed, limits.member, partial(_filter_group_members, limits=limits), schema
    )


def find_candidate_occurrences(
    sketched: DataFrame,
    frequent_seeds: DataFrame,
    column_bytes: dict,
    limits: PassageLimits,
) -> DataFrame:
    """Return one row per occurrence that may share a passage with another. ``opens`` is null unless it is still a query.

    ``sketched`` holds each document's ``sketch`` and its ``occurrences`` as ``OCCURRENCE_DTYPE`` records, and
    ``column_bytes`` gives the total size of each. Only seeds in ``frequent_seeds`` are split into multiple groups.
    """
    common = _collect_common_seed_stats(sketched, frequent_seeds)
    role_pairs = ("n_open", "n_sources"), ("n_following", "n_unusual")
    group_counts = {
        name: _count_groups(common[name]) for pair in role_pairs for name in pair
    }
    n_copies = sum(
        int(common[query] @ group_counts[source] + common[source] @ group_counts[query])
        for query, source in role_pairs
    )
    n_members = (
        column_bytes["occurrences"] // OCCURRENCE_DTYPE.itemsize
        - int(common["n_sources"].sum())
        + n_copies
    )
    n_bytes = n_members * limits.member.itemsize
    n_passes = (
        n_bytes
        // max(SHUFFLED_WORD_BYTES * column_bytes["sketch"], _SHUFFLE_FLOOR_BYTES)
        + 1
    )
    assign_fns = (
        partial(
            _assign_comparison_groups,
            common=common | group_counts,
            turn=i,
            n_turns=n_passes,
        )
        for i in range(n_passes)
    )
    pass_results = [
        _run_group_comparisons(
            sketched, assign_fn, n_bytes // (n_passes * _BUCKET_BYTES) + 1, limits
        )
        for assign_fn in assign_fns
    ]
    occurrences = reduce(DataFrame.unionByName, pass_results).groupBy(
        "seed", "doc_id", "digest", "position", "before"
    )
    return occurrences.agg(F.max("opens").alias("opens"))
