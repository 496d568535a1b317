"""Vectorized pruning of context pairs that cannot share a passage.

Both filters (bigram overlap and edit distance) are bounds satisfied by every pair that ``contexts.ContextMatcher``
would match, so they never change the result. Rows that are not sources are called query rows.
"""

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slatewise.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    ranges,
    find_representative_indices,
)
from slatewise.llm.chaining import max_passage_edits, words_per_edit

_ROWS_PER_CHUNK = 48
_PAIRS_AT_ONCE, _PAIRS_WAITING = 4_096, 65_536

# The group, bigram hash and row index are packed into one integer sort key, with the hash in the middle bits.
_ROW_BITS = 20
_ASKED_SLOTS = 1 << 19
_PADDING = np.uint32(0xFFFFFFFF)

# A bigram is common in a group if the sources containing it exceed both this count and this fraction of its sources.
_COMMON_HOLDERS, _COMMON_SHARE = 16, 0.25


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1], [len(values) > 0]])
    )


def _index_bigrams(
    words: np.ndarray, groups: np.ndarray, is_source: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build an inverted index of sorted bigram keys, row indices and counts. Keys are odd from the seed onwards.

    Most bigrams that appear in no query row of the group are omitted.
    """
    salted = (
        words[:, :-1] * np.uint32(0x9E3779B1)
        + words[:, 1:]
        + groups.astype(np.uint32)[:, None]
    )
    hashes = salted * np.uint32(0x85EBCA6B) >> 2 * _ROW_BITS - 31 << 1
    hashes[:, words.shape[1] // 2 :] |= 1
    hashes = (hashes | ((words[:, :-1] == 0) | (words[:, 1:] == 0)) * _PADDING).ravel()

    # A run of one repeated word has the same bigram throughout, so collapse it into a single entry.
    is_run_start = np.append(True, hashes[1:] != hashes[:-1])
    is_run_start[:: salted.shape[1]] = True
    is_queried = np.zeros(_ASKED_SLOTS, bool)
    is_queried[hashes.reshape(salted.shape)[~is_source].ravel() & _ASKED_SLOTS - 1] = (
        True
    )
    keep = is_queried.take(hashes & _ASKED_SLOTS - 1) & (hashes != _PADDING)
    starts = np.flatnonzero(keep & is_run_start)
    ends = np.flatnonzero(keep & np.roll(is_run_start, -1))
    rows = starts // salted.shape[1]
    entries = (
        groups[rows] << 64 - _ROW_BITS
        | hashes[starts].astype(np.int64) << _ROW_BITS
        | rows
    ).view(np.uint64)
    run_entries = entries[ends > starts]
    extra_counts = (ends - starts)[ends > starts]
    entries.sort()
    bounds = _find_run_boundaries(entries)
    entries = entries[bounds[:-1]]
    counts = np.diff(bounds)
    np.add.at(counts, np.searchsorted(entries, run_entries), extra_counts)
    return (
        entries.view(np.int64) >> _ROW_BITS,
        entries.view(np.int64) & (1 << _ROW_BITS) - 1,
        counts,
    )


def _find_bigram_overlaps(
    words: np.ndarray,
    groups: np.ndarray,
    is_source: np.ndarray,
    is_run_start: np.ndarray,
    min_overlap: int,
) -> Iterator[np.ndarray]:
    """Yield stacked query rows, earlier sources and upper bounds on their bigram overlap that reach ``min_overlap``."""
    keys, row_ids, counts = _index_bigrams(words, groups, is_source)
    is_repeated = (keys == np.roll(keys, 1)) | (keys == np.roll(keys, -1))
    dtype = np.min_scalar_type(words.shape[1])
    keys = keys[is_repeated]
    row_ids = row_ids[is_repeated]
    counts = counts[is_repeated].astype(dtype)
    sources = np.flatnonzero(is_source)
    source_offsets = lengths_to_offsets(is_source)
    is_posting = is_source[row_ids]
    postings = source_offsets[row_ids[is_posting]]
    posting_counts = counts[is_posting]
    posting_offsets = lengths_to_offsets(is_posting)
    bounds = _find_run_boundaries(keys)
    starts, ends = (
        np.repeat(posting_offsets[edge], np.diff(bounds))
        for edge in (bounds[:-1], bounds[1:])
    )

    # Rare bigrams are counted from their posting lists. For common ones, the smaller row total bounds the overlap.
    thresholds = np.maximum(
        _COMMON_SHARE * np.bincount(groups, is_source), _COMMON_HOLDERS
    )
    is_common = ends - starts > thresholds[groups][row_ids]
    common_counts = np.bincount(
        row_ids + len(words) * (keys & 1), counts * is_common, 2 * len(words)
    )
    common_counts = common_counts.astype(dtype).reshape(2, -1)
    probes = np.flatnonzero(~is_posting & ~is_common & (posting_offsets[:-1] > starts))
    probes = probes[np.argsort(row_ids[probes])]
    probe_rows, probe_counts, starts, n_earlier = (
        row_ids[probes],
        counts[probes],
        starts[probes],
        posting_offsets[probes] - starts[probes],
    )

    prev_words = words[:, words.shape[1] // 2 - 1].copy()
    query_rows = np.flatnonzero(~is_source)
    for rows in (
        query_rows[i : i + _ROWS_PER_CHUNK]
        for i in range(0, len(query_rows), _ROWS_PER_CHUNK)
    ):
        first_source = source_offsets[np.searchsorted(groups, groups[rows[0]])]
        candidates = sources[first_source : source_offsets[rows[-1]]]
        chunk = slice(*np.searchsorted(probe_rows, (rows[0], rows[-1] + 1)))
        posting_idx = ranges(starts[chunk], n_earlier[chunk])
        pair_idx = (
            np.repeat(
                np.searchsorted(rows, probe_rows[chunk]) * len(candidates)
                - first_source,
                n_earlier[chunk],
            )
            + postings[posting_idx]
        )
        shared_counts = np.minimum(
            np.repeat(probe_counts[chunk], n_earlier[chunk]),
            posting_counts[posting_idx],
        )
        overlap = np.zeros(len(rows) * len(candidates), dtype)
        np.add.at(overlap, pair_idx, shared_counts)
        overlap = sum(
            (np.minimum(side[rows, None], side[candidates]) for side in common_counts),
            overlap.reshape(len(rows), -1),
        )
        hits = np.flatnonzero(
            (overlap >= min_overlap)
            & (
                is_run_start[rows, None]
                | (prev_words[rows, None] != prev_words[candidates])
            )
        )
        pairs = np.stack(
            [
                rows[hits // len(candidates)],
                candidates[hits % len(candidates)],
                overlap.ravel()[hits],
            ]
        )
        yield pairs[:, (pairs[1] < pairs[0]) & (groups[pairs[0]] == groups[pairs[1]])]


def _compute_prefix_scores(
    query: np.ndarray, source: np.ndarray, edit_cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best alignment score of each prefix of ``query``, and the edit distance of the full ``query``.

    Prefixes are scored against the ``source`` prefixes that end in the same word. Each column is one pair of texts.
    The edit distance table is filled by antidiagonals, for all pairs at once. Scores are doubled, and are never
    underestimated for alignments with at most ``len(source) - len(query)`` edits.
    """
    dtype = np.min_scalar_type(len(query) + len(source) + 1).type
    band = len(source) - len(query)
    sentinel = dtype(np.iinfo(dtype).max)
    cost = min(int(2 * edit_cost), 1 << 14)
    score_dtype = np.min_scalar_type(-cost * int(sentinel)).type
    prev2, prev, curr = (
        np.full((len(query) + 1, query.shape[1]), diagonal, dtype)
        for diagonal in range(3)
    )
    scores = np.full(prev.shape, -cost * int(sentinel), score_dtype)
    distances = np.full(query.shape[1], len(query), dtype)
    for diagonal in range(2, len(query) + len(source) + 1):
        low = max((diagonal - band - 1) // 2, 0)
        high = min(len(query), diagonal - 1, (diagonal + band) // 2)
        mismatch = (
            query[low:high] != source[diagonal - high - 1 : diagonal - low - 1][::-1]
        ).view(np.uint8)
        cells = curr[low + 1 : high + 1]
        best = scores[low + 1 : high + 1]
        np.minimum(prev[low:high], prev[low + 1 : high + 1], out=cells)
        cells += 1
        np.minimum(cells, prev2[low:high] + mismatch, out=cells)
        np.maximum(
            best,
            diagonal - cost * (cells | mismatch * sentinel).astype(score_dtype),
            out=best,
        )
        curr[low], curr[high + 1 : high + 2] = diagonal, diagonal
        prev2, prev, curr = prev, curr, prev2
        if high == len(query):
            np.minimum(distances, cells[-1], out=distances)
    scores[0] = 0
    return scores, distances


class _ContextFlanks:
    """Left and right flanks of each context as 16-bit words, ordered outwards. Values 0 and 1 are reserved for padding."""

    def __init__(self, words: np.ndarray, is_source: np.ndarray, pad_width: int):
        middle = words.shape[1] // 2
        padding = is_source.astype(np.uint16)[:, None]
        truncated = np.where(words != 0, words.astype(np.uint16) | 2, padding)
        flanks = np.full((2, len(words), middle + pad_width), padding)
        flanks[0, :, :middle], flanks[1, :, :middle] = (
            truncated[:, middle - 1 :: -1],
            truncated[:, middle:],
        )
        self.words = flanks.reshape(2 * len(words), -1)
        blocks = np.pad(self.words, ((0, 0), (0, -self.words.shape[1] % 4))).view(
            np.uint64
        )
        self._digests = np.cumsum(
            splitmix64(
                blocks + splitmix64(np.arange(blocks.shape[1], dtype=np.uint64))
            ),
            axis=1,
        )

    def digest(self, flank_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a hash covering at least the first ``lengths`` words of each flank."""
        return self._digests[flank_ids, lengths - 1 >> 2]

    def beyond(
        self, flank_ids: np.ndarray, offsets: np.ndarray, length: int
    ) -> np.ndarray:
        return sliding_window_view(self.words, length, axis=1)[
            flank_ids, offsets
        ].T.copy()


def _may_align(
    flanks: _ContextFlanks, pairs: np.ndarray, min_words: int, min_identity: float
) -> np.ndarray:
    """Return whether the exact match between each pair of contexts could be extended into a passage."""
    overlap = pairs[2]
    edit_cost = words_per_edit(min_identity)
    query, source = np.hstack([pairs[:2], pairs[:2] + len(flanks.words) // 2])

    # An edit breaks at most two bigrams and must be offset by more matching ones, so a low overlap allows few edits.
    edit_budget = np.minimum(
        (overlap + 1) / max(edit_cost - 2, 1e-9) + 1e-6,
        max_passage_edits(min_words, min_identity),
    )
    max_edits = int(edit_budget.max())
    window = max_edits + max_edits // 4 + 1
    prefix_lengths = (
        flanks.words.take(query, axis=0) != flanks.words.take(source, axis=0)
    ).argmax(axis=1)

    # In periodic text, most sources are identical within the compared window, so align only one representative.
    representatives = find_representative_indices(
        flanks.digest(source, prefix_lengths + window + max_edits)
        + query.view(np.uint64)
    )
    is_representative = representatives == np.arange(len(representatives))
    query = query[is_representative]
    source = source[is_representative]
    offsets = prefix_lengths[is_representative]
    words = flanks.beyond(query, offsets, window), flanks.beyond(
        source, offsets, window + max_edits
    )
    (scores, distances), (left, right) = _compute_prefix_scores(
        *words, edit_cost
    ), lengths_to_offsets(is_representative)[representatives].reshape(2, -1)

    suffix_max = scores.copy()
    match_lengths = prefix_lengths.reshape(2, -1).sum(axis=0)
    for length in reversed(range(window)):
        np.maximum(suffix_max[length], suffix_max[length + 1], out=suffix_max[length])
    passes = np.minimum(distances[left], distances[right]) <= edit_budget

    # Most pairs fail even a relaxed bound, where the longer flank supplies half the missing words and the other none.
    half_missing = ((min_words - match_lengths + 1) // 2).clip(0, window)
    upper_bound = np.maximum(
        *(
            match_lengths * 2 + suffix_max[half_missing, a] + suffix_max[0, b]
            for a, b in permutations((left, right))
        )
    )
    undecided = np.flatnonzero((upper_bound >= 0) & ~passes)
    left_lengths = np.arange(window + 1)[:, None]
    right_lengths = min_words - match_lengths[undecided] - left_lengths
    totals = (
        2 * match_lengths[undecided]
        + scores.take(left[undecided], axis=1)
        + suffix_max[right_lengths.clip(0, window), right[undecided]]
    )
    passes[undecided] = ((totals >= 0) & (right_lengths <= window)).any(axis=0)
    return passes


def find_candidate_pairs(
    words: np.ndarray,
    groups: np.ndarray,
    is_source: np.ndarray,
    is_run_start: np.ndarray,
    min_words: int,
    min_identity: float,
) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of query rows and the earlier sources in the same group that they may match.

    Pairs are sorted by query row and then by source, and no query row appears in two arrays. ``groups`` holds each
    row's group id in ascending order. Unless a row starts a run of seeds (``is_run_start``), sources with the same
    word before the seed are excluded.
    """

    def filter_by_alignment(chunks: list[np.ndarray]) -> np.ndarray:
        """Keep pairs that may align, batching them by edit budget since a batch's largest sets the table size."""
        pairs = np.hstack(chunks)
        order = np.argsort(pairs[2].astype(np.uint16), kind="stable")
        is_paired = np.bincount(pairs[:2].ravel(), minlength=len(words)) > 0
        flanks = _ContextFlanks(
            words[is_paired],
            is_source[is_paired],
            9 * max_passage_edits(min_words, min_identity) // 4 + 1,
        )
        reindexed = np.vstack(
            [lengths_to_offsets(is_paired)[pairs[:2]], pairs[2]]
        ).take(order, axis=1)
        batches = np.array_split(
            reindexed, -(-pairs.shape[1] // _PAIRS_AT_ONCE), axis=1
        )
        passes = np.concatenate(
            [_may_align(flanks, batch, min_words, min_identity) for batch in batches]
        )
        return pairs[:2, np.sort(order[passes])]

    pending, min_overlap = [], int(
        np.ceil(min_words * (2 * min_identity - 1) - 1 - 1e-6)
    )
    for pairs in _find_bigram_overlaps(
        words, groups, is_source, is_run_start, min_overlap
    ):
        pending += [pairs] if pairs.size else []
        if sum(chunk.shape[1] for chunk in pending) >= _PAIRS_WAITING:
            yield filter_by_alignment(pending)
            pending = []
    if pending:
        yield filter_by_alignment(pending)
