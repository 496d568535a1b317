"""Match the context around a seed occurrence against the contexts of its earlier occurrences.

A *context* is a row of word hashes centered on the seed's first word, zero-padded past the document boundaries.
Two bounds, which hold for every passage shorter than twice the minimum length, prune most pairs before alignment.
"""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slatewise.llm.arrays import lengths_to_offsets, ranges
from slatewise.llm.chaining import max_passage_edits, words_per_edit

# Contexts are aligned in batches. The first batch is small because the first match usually ends the search.
_ALIGNED_FIRST, _ALIGNED_AT_ONCE = 1, 128

# Above this many candidate sources, prefiltering with the word index is cheaper than aligning them all.
_LONG_SEARCH_THRESHOLD = 512

# Bigrams found in more than one in this many contexts are counted with per-context flags instead of posting lists.
_COMMON_BIGRAM_THRESHOLD = 32


def _isin(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << 16, bool)
    table[test_values] = True
    table[0] = False
    return table.take(values)


def _keys(hashes: np.ndarray, is_valid: np.ndarray, middle: int) -> np.ndarray:
    """Build a 16-bit key from each hash, its side of the seed and its occurrence index counting outward.

    Padding maps to 0. The occurrence index makes a repeated word match only as often as it appears in both contexts.
    Collisions can only cause false positives.
    """
    keys = (hashes >> 16).astype(np.uint16)
    for side_index, side in enumerate((keys[:, middle - 1 :: -1], keys[:, middle:])):
        order = np.argsort(side, kind="stable")
        columns = np.arange(side.shape[1], dtype=np.uint16)
        sorted_keys = np.take_along_axis(side, order, axis=1)
        repeats = columns - np.maximum.accumulate(
            columns * (sorted_keys != np.roll(sorted_keys, 1, axis=1)), axis=1
        )
        np.put_along_axis(
            side,
            order,
            sorted_keys + (2 * repeats + side_index) * np.uint16(40_503),
            axis=1,
        )
    return np.maximum(keys, 1) * is_valid


def _compute_best_scores(
    queries: np.ndarray, sources: np.ndarray, edit_cost: float, max_edits: int
) -> np.ndarray:
    """Return, per row and length, the best score of a prefix alignment at least that long that ends in a match.

    All rows are processed together. Each iteration allows one more edit and extends every diagonal along its run of
    matching words.
    """
    (n_rows, width), diagonals = queries.shape, np.arange(-max_edits, max_edits + 1)
    shifted = sliding_window_view(
        np.pad(sources, ((0, 0), (max_edits, max_edits))), width, axis=1
    )[:, ::-1]
    is_equal = np.zeros((n_rows, len(diagonals), width + 1), bool)
    is_equal[:, :, :width] = (shifted == queries[:, None]) & (queries != 0)[:, None]
    is_equal = is_equal.ravel()
    run_ends = np.flatnonzero(is_equal[:-1] > is_equal[1:]) + 1
    offsets = (width + 1) * np.arange(n_rows * len(diagonals)).reshape(
        n_rows, -1
    ).T.copy()
    limits = np.minimum(
        np.count_nonzero(queries, axis=1),
        np.count_nonzero(sources, axis=1) + diagonals[:, None],
    )

    best = np.full((n_rows, width + 1), -np.inf)
    unreachable = -2 - max_edits
    furthest = np.full((len(diagonals) + 2, n_rows), unreachable)
    best[:, 0], furthest[max_edits + 1] = 0, -1
    for edits in range(max_edits + 1):
        low = max_edits - edits
        high = max_edits + edits + 1
        front = np.maximum(
            np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1,
            furthest[low + 2 : high + 2],
        )
        front[front > limits[low:high]] = unreachable
        cells = (offsets[low:high] + np.maximum(front, 0)).ravel()
        extended = np.flatnonzero(is_equal[cells] & (front >= 0).ravel())
        diagonal, row = np.divmod(extended, n_rows)
        ends = front[diagonal, row] = run_ends[
            np.searchsorted(run_ends, cells[extended], "right")
        ] % (width + 1)
        np.maximum.at(
            best, (row, ends), ends - (diagonal - edits) / 2 - edit_cost * edits
        )
        furthest[low + 1 : high + 1] = front
    return np.maximum.accumulate(best[:, ::-1], axis=1)[:, ::-1]


def _apply_in_chunks(func: Callable, pairs: np.ndarray) -> np.ndarray:
    chunks = (
        pairs[:, start : start + _ALIGNED_AT_ONCE]
        for start in range(0, pairs.shape[1], _ALIGNED_AT_ONCE)
    )
    return np.concatenate([pairs[0, :0], *[func(*chunk) for chunk in chunks]])


class _ContextWordIndex:
    """Unigram and bigram index over contexts, used to prune candidates before alignment."""

    def __init__(self, words: np.ndarray, min_words: int, min_identity: float):
        self._words = words
        self._middle = words.shape[1] // 2
        self._min_words = min_words
        self._min_identity = min_identity
        self._misses = np.arange(
            max_passage_edits(min_words, min_identity) + 1, dtype=np.int32
        )
        misses = self._misses[:, None] + self._misses
        min_hits = (
            min_identity * np.maximum(min_words, misses / max(1 - min_identity, 1e-12))
            - 1e-6
        )
        self._needed = np.ceil(min_hits.clip(max=words.shape[1] + 1)).astype(np.int32)
        is_valid = words != 0
        self._singles = _keys(words, is_valid, self._middle)
        bigrams = (words[:, :-1] * np.uint32(0x9E3779B1) + words[:, 1:]) * np.uint32(
            0x85EBCA6B
        )
        self._pairs = _keys(bigrams, is_valid[:, :-1] & is_valid[:, 1:], self._middle)
        self._rows_by_pair = (
            np.argsort(self._pairs.ravel(), kind="stable") // bigrams.shape[1]
        )
        self._pair_counts = np.bincount(self._pairs.ravel(), minlength=1 << 16)
        self._pair_starts = lengths_to_offsets(self._pair_counts)
        self._pair_counts[0] = 0
        common = np.flatnonzero(
            self._pair_counts
            > max(len(words) // _COMMON_BIGRAM_THRESHOLD, _COMMON_BIGRAM_THRESHOLD)
        )
        self._common_lines = np.zeros(1 << 16, np.uint16)
        self._common_lines[common], self._pair_counts[common] = (
            1 + np.arange(len(common)),
            0,
        )
        self._has_common = np.zeros(
            (1 + len(common), len(words)), np.min_scalar_type(words.shape[1])
        )
        self._has_common[
            self._common_lines[self._pairs], np.arange(len(words))[:, None]
        ] = 1

    def _hits_before_misses(self, is_hit: np.ndarray) -> np.ndarray:
        padded = np.concatenate(
            [is_hit, np.zeros((len(is_hit), len(self._misses)), bool)], axis=1
        )
        return (
            np.argsort(padded, kind="stable")[:, : len(self._misses)].astype(np.int32)
            - self._misses
        )

    def plausible(self, row: int, candidates: np.ndarray) -> np.ndarray:
        # Bigram count filter: each edit breaks at most two bigrams.
        bigrams = self._pairs[row]
        postings = self._rows_by_pair[
            ranges(self._pair_starts[bigrams], self._pair_counts[bigrams])
        ]
        flag_rows = self._common_lines.take(bigrams)
        common = self._has_common[
            flag_rows[flag_rows > 0], candidates[0] : candidates[-1] + 1
        ]
        shared_bigrams = np.bincount(postings, minlength=len(self._words))[candidates]
        shared_bigrams += common.sum(axis=0, dtype=common.dtype)[
            candidates - candidates[0]
        ]
        candidates = candidates[
            shared_bigrams >= self._min_words * (2 * self._min_identity - 1) - 1 - 1e-6
        ]
        if not len(candidates):
            return candidates
        # Unigram filter: some window around the seed must contain enough words that also occur in the other context.
        is_hit = _isin(self._singles[candidates], self._singles[row])
        has_enough_hits = np.count_nonzero(is_hit, axis=1) >= self._needed[0, 0]
        candidates = candidates[has_enough_hits]
        is_hit = is_hit[has_enough_hits]
        left_hits = self._hits_before_misses(is_hit[:, self._middle - 1 :: -1])
        right_hits = self._hits_before_misses(is_hit[:, self._middle :])
        return candidates[
            (left_hits[:, :, None] + right_hits[:, None, :] >= self._needed).any(
                axis=(1, 2)
            )
        ]


class ContextMatcher:
    def __init__(self, words: np.ndarray, min_words: int, min_identity: float):
        self._words = words
        self._middle = words.shape[1] // 2
        self._min_words = min_words
        self._min_identity = min_identity
        self._edit_limits = words_per_edit(min_identity), max_passage_edits(
            min_words, min_identity
        )

    @cached_property
    def _index(self) -> _ContextWordIndex:
        return _ContextWordIndex(self._words, self._min_words, self._min_identity)

    def _share_passage(
        self, rows: np.ndarray | int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``candidates`` that align with their row through the seed.

        The result agrees with ``chaining.find_passage_through_anchor``.
        """
        contexts = self._words[np.stack(np.broadcast_arrays(rows, candidates))]
        queries, sources = np.concatenate(
            [contexts[:, :, self._middle - 1 :: -1], contexts[:, :, self._middle :]],
            axis=1,
        )
        scores = _compute_best_scores(queries, sources, *self._edit_limits)
        left_scores, right_scores = np.split(scores[:, : self._min_words + 1], 2)
        return (left_scores + right_scores[:, ::-1]).max(axis=1) >= -1e-9

    def _equal_words(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        query = self._words[rows, self._middle :]
        source = self._words[candidates, self._middle :]
        return np.logical_and.accumulate((query == source) & (query != 0), axis=1).sum(
            axis=1
        )

    def _stay_equal(self, pairs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose exact match, starting at the seed, is longer than ``lengths`` words."""
        query, source = self._words[
            pairs, self._middle + lengths.clip(0, self._middle - 1)
        ]
        is_longer = (
            (lengths >= 0) & (lengths < self._middle) & (query == source) & (query != 0)
        )
        is_longer[is_longer] = (
            _apply_in_chunks(self._equal_words, pairs[:, is_longer])
            > lengths[is_longer]
        )
        return is_longer | (lengths < 0)

    def _search(self, pairs: np.ndarray, search_ids: np.ndarray) -> np.ndarray:
        """Align each search's candidates in growing batches. After a match, keep only longer exact matches."""
        longest = np.full(search_ids.max(initial=0) + 1, -1)
        results = [pairs[:, :0]]
        batch_size = _ALIGNED_FIRST
        while len(search_ids):
            in_batch = (
                np.arange(len(search_ids))
                - lengths_to_offsets(np.bincount(search_ids))[search_ids]
                < batch_size
            )
            matched = np.flatnonzero(in_batch)[
                _apply_in_chunks(self._share_passage, pairs[:, in_batch]) > 0
            ]
            match_lengths = _apply_in_chunks(self._equal_words, pairs[:, matched])
            running_max = np.maximum.accumulate(
                search_ids[matched] * (self._middle + 1) + match_lengths
            )
            results.append(pairs[:, matched[np.diff(running_max, prepend=-1) > 0]])
            np.maximum.at(longest, search_ids[matched], match_lengths)
            is_pending = ~in_batch & self._stay_equal(pairs, longest[search_ids])
            pairs = pairs[:, is_pending]
            search_ids = search_ids[is_pending]
            batch_size = 4 * batch_size
        return np.hstack(results)

    def matches(self, pairs: np.ndarray, group_ids: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the columns of ``pairs`` that ``sources`` selects for each combination of row and group id.

        ``pairs[0]`` holds the rows and ``pairs[1]`` their candidates, both in ascending order.
        """
        keys = (pairs[0] << 32) + group_ids
        order = np.argsort(keys, kind="stable")
        pairs, search_ids = pairs[:, order], np.cumsum(
            np.diff(keys[order], prepend=0) > 0
        )
        is_long = np.bincount(search_ids) > _LONG_SEARCH_THRESHOLD
        yield self._search(
            pairs[:, ~is_long[search_ids]], search_ids[~is_long[search_ids]]
        )
        for rows, candidates in (
            pairs[:, search_ids == search_id] for search_id in np.flatnonzero(is_long)
        ):
            yield from (
                np.array([[rows[0]], [source]])
                for source in self.sources(rows[0], candidates, opens=True)
            )

    def sources(self, row: int, candidates: np.ndarray, opens: bool) -> Iterator[int]:
        """Yield the first candidate that shares a passage with ``row``, then any with a longer exact match.

        ``candidates`` must be sorted ascending. ``opens`` indicates that the seed starts a span. Otherwise, candidates
        with the same preceding word are skipped because they were already checked with an earlier seed.
        """
        words, middle = self._words, self._middle
        if not opens:
            candidates = candidates[
                words[candidates, middle - 1] != words[row, middle - 1]
            ]
        if len(candidates):
            candidates = self._index.plausible(row, candidates)
        pairs = np.stack([np.full_like(candidates, row), candidates])
        return iter(self._search(pairs, np.zeros_like(candidates))[1])
