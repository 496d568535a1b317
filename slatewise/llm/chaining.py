"""Seed chaining and word-level alignment between two documents.

An *anchor* is a pair of word positions, one in each document, at which the same seed occurs.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import compress, count, pairwise, product
from math import ceil, floor, inf
from operator import ne
from typing import NamedTuple

Anchor = tuple[int, int]

# X-drop threshold: stop extending once the score is this many edits below the best score so far.
_DROP_EDITS = 4


class TruncationFlags(NamedTuple):
    """Whether the (document, source) word sequences may be truncated at the start and at the end."""

    before: tuple[bool, bool] = (False, False)
    after: tuple[bool, bool] = (False, False)


class TruncatedContextError(Exception):
    """Raised when an alignment could extend past the boundary of a truncated word sequence."""


class _PrefixMaxTree:
    """A Fenwick tree for querying the maximum value stored below a given rank."""

    def __init__(self, size: int):
        self._nodes = [(float("-inf"), -1)] * (size + 1)

    def store(self, rank: int, value: tuple[float, int]) -> None:
        node = rank + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def below(self, rank: int) -> tuple[float, int]:
        best = self._nodes[0]
        while rank:
            best = max(best, self._nodes[rank])
            rank &= rank - 1
        return best


def find_collinear_chains(
    anchors: Sequence[Anchor], max_gap: int
) -> list[list[Anchor]]:
    """Partition anchors into chains that increase in both positions, returning the highest-scoring chain first.

    Anchors must have distinct first positions. Each anchor scores 1, and the gap penalty between consecutive anchors
    is their mean distance in the two documents divided by ``max_gap``. That penalty is a difference of two position
    sums, so an anchor's best predecessor can be found with a prefix-maximum query.
    """
    anchors = sorted(anchors)
    if anchors and all(
        b < y and x - a + y - b < 2 * max_gap for (a, b), (x, y) in pairwise(anchors)
    ):
        return [anchors]
    source_positions = sorted({source_pos for _, source_pos in anchors})
    prefix_max = _PrefixMaxTree(len(source_positions))
    scores = []
    predecessors = []
    for index, (pos, source_pos) in enumerate(anchors):
        rank = bisect_left(source_positions, source_pos)
        best_value, predecessor = prefix_max.below(rank)
        gain = best_value - (pos + source_pos)
        scores.append(2 * max_gap + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
        prefix_max.store(rank, (scores[-1] + pos + source_pos, index))

    chains, visited = [], {-1}
    for index in sorted(range(len(anchors)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


class Alignment(NamedTuple):
    """An alignment of ``words[start:end]`` to ``source[source_start:source_end]`` with at most ``edits`` edits."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def length(self) -> float:
        return (self.end - self.start + self.source_end - self.source_start) / 2


def words_per_edit(min_identity: float) -> float:
    """Return the number of aligned words required per edit, rounded so that exactly ``min_identity`` qualifies."""
    return floor(round(1e9 / max(1 - min_identity, 1e-12), 3)) / 1e9


def max_passage_edits(min_words: int, min_identity: float) -> int:
    """Return the maximum number of edits in a passage shorter than twice ``min_words``.

    Longer passages need not be considered, because one of their halves is itself a valid passage.
    """
    return int(2 * min_words / (words_per_edit(min_identity) - 0.5))


def intact_words(min_words: int, min_identity: float) -> int:
    """Return the length of a passage's longest exact match in the worst case of evenly spaced edits."""
    edit_cost = words_per_edit(min_identity)
    return min(
        ceil(
            (length - n_changed)
            / (
                n_changed
                + int((length - edit_cost * n_changed) / (edit_cost - 0.5))
                + 1
            )
        )
        for length in range(min_words, 2 * min_words)
        for n_changed in range(int(length / edit_cost) + 1)
    )


def _extend_alignment(
    words: Sequence[int],
    source: Sequence[int],
    edit_cost: float,
    is_truncated: tuple[bool, bool],
) -> tuple[int, int, int]:
    """Return the lengths of the two best-aligning prefixes and the number of edits between them.

    Uses greedy X-drop extension (Zhang et al., 2000): for each additional edit, extend the run of matching words on
    every diagonal that has not been pruned.
    """
    match_len = next(
        compress(count(), map(ne, words, source)), min(len(words), len(source))
    )
    boundary = len(words) if is_truncated[0] else inf
    source_boundary = len(source) if is_truncated[1] else inf
    if match_len + _DROP_EDITS >= min(boundary, source_boundary):
        raise TruncatedContextError
    # Fast path: most seeds lie in a short common phrase. If no words match just past it, edits cannot raise the score.
    if set(words[match_len : match_len + _DROP_EDITS + 1]).isdisjoint(
        source[match_len : match_len + _DROP_EDITS + 1]
    ):
        return match_len, match_len, 0
    n_words = len(words)
    n_source = len(source)
    x_drop = edit_cost * _DROP_EDITS
    best_score = 0.0
    best = (0, 0, 0)
    min_diagonal = 0
    frontier = [match_len]
    for edits in count():
        next_frontier = [-1] * (len(frontier) + 2)
        penalty = edit_cost * edits
        band_lo = None
        for k, pos in enumerate(frontier):
            source_pos = pos - min_diagonal - k
            if pos < 0 or pos > n_words or source_pos > n_source:
                continue
            while (
                pos < n_words
                and source_pos < n_source
                and words[pos] == source[source_pos]
            ):
                pos, source_pos = pos + 1, source_pos + 1
            if pos >= boundary or source_pos >= source_boundary:
                raise TruncatedContextError
            score = (pos + source_pos) / 2 - penalty
            if score >= best_score:
                best_score, best = score, (pos, source_pos, edits)
            if score > best_score - x_drop:
                if next_frontier[k] < pos:
                    next_frontier[k] = pos
                if next_frontier[k + 1] <= pos:
                    next_frontier[k + 1] = pos + 1
                next_frontier[k + 2], band_lo, band_hi = (
                    pos + 1,
                    k if band_lo is None else band_lo,
                    k,
                )
        if band_lo is None:
            return best
        min_diagonal = min_diagonal + band_lo - 1
        frontier = next_frontier[band_lo : band_hi + 3]


def _extend_anchors(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    edit_cost: float,
    truncation: TruncationFlags,
) -> Iterator[Alignment]:
    """Extend each anchor in both directions, skipping anchors covered by a previous alignment."""
    end = 0
    for pos, source_pos in chain:
        if pos >= end:
            left, source_left, left_edits = _extend_alignment(
                words[:pos][::-1],
                source[:source_pos][::-1],
                edit_cost,
                truncation.before,
            )
            right, source_right, right_edits = _extend_alignment(
                words[pos:], source[source_pos:], edit_cost, truncation.after
            )
            end = pos + right
            yield Alignment(
                pos - left,
                end,
                source_pos - source_left,
                source_pos + source_right,
                left_edits + right_edits,
            )


def _count_gap_edits(previous: Alignment, current: Alignment) -> int:
    """Return the number of edits needed to bridge the gap between two consecutive alignments."""
    gaps = current.start - previous.end, current.source_start - previous.source_end
    return max(*gaps, 0) - min(*gaps, 0)


def align_chain(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    min_identity: float,
    max_gap_edits: int,
    truncation: TruncationFlags = TruncationFlags(),
) -> list[Alignment]:
    """Return the local alignments along ``chain``, each with an edit rate of at most ``1 - min_identity``.

    Adjacent alignments are merged across gaps of up to ``max_gap_edits`` unmatched words. The longest merge that meets
    ``min_identity`` is kept, even if a shorter one would not meet it. Raises ``TruncatedContextError`` if an alignment
    reaches a boundary flagged in ``truncation``.
    """
    edit_cost = words_per_edit(min_identity)
    alignments = []
    cursor = 0
    segments = list(_extend_anchors(words, source, chain, edit_cost, truncation))
    while cursor < len(segments):
        best = merged = segments[cursor]
        for index in range(cursor + 1, len(segments)):
            segment = segments[index]
            gap_edits = _count_gap_edits(merged, segments[index])
            if gap_edits > max_gap_edits or segment.start < merged.start:
                break
            merged = merged._replace(
                end=segment.end,
                source_end=segment.source_end,
                edits=merged.edits + gap_edits + segment.edits,
            )
            if merged.length >= edit_cost * merged.edits:
                best, cursor = merged, index
        alignments.append(best)
        cursor += 1
    return alignments


def _find_extensions(
    words: Sequence[int], source: Sequence[int], edit_cost: float, max_edits: int
) -> list[tuple]:
    """Return the prefix alignments that end in a match and outscore all longer ones.

    Each is a tuple of ``(score, length, source_length, edits)``.
    """
    candidates, frontier = [], {0: 0}
    for edits in range(max_edits + 1):
        next_frontier = {}
        for diagonal, start in frontier.items():
            pos = start
            max_pos = min(len(words), len(source) + diagonal)
            if pos > max_pos:
                continue
            while pos < max_pos and words[pos] == source[pos - diagonal]:
                pos += 1
            if pos > start or not edits:
                candidates.append(
                    (pos, pos - diagonal / 2 - edit_cost * edits, pos - diagonal, edits)
                )
            for next_diagonal, next_pos in (
                (diagonal - 1, pos),
                (diagonal, pos + 1),
                (diagonal + 1, pos + 1),
            ):
                if next_frontier.get(next_diagonal, -1) < next_pos:
                    next_frontier[next_diagonal] = next_pos
        frontier = next_frontier
    extensions = []
    for pos, score, source_pos, edits in sorted(candidates, reverse=True):
        if not extensions or score > extensions[-1][0]:
            extensions.append((score, pos, source_pos, edits))
    return extensions


def find_passage_through_anchor(
    words: Sequence[int],
    source: Sequence[int],
    anchor: Anchor,
    min_words: int,
    min_identity: float,
) -> Alignment | None:
    """Return the best alignment through ``anchor`` that meets ``min_words`` and ``min_identity``, or None.

    Both ends must be matching words. Unlike in a local alignment, an end with a negative score is kept as long as the
    total score is non-negative.
    """
    (pos, source_pos), edit_params = anchor, (
        words_per_edit(min_identity),
        max_passage_edits(min_words, min_identity),
    )
    left_extensions = _find_extensions(
        words[:pos][::-1], source[:source_pos][::-1], *edit_params
    )
    extension_pairs = product(
        left_extensions,
        _find_extensions(words[pos:], source[source_pos:], *edit_params),
    )
    passages = [
        (
            left_score + right_score,
            Alignment(
                pos - left,
                pos + right,
                source_pos - source_left,
                source_pos + source_right,
                left_edits + right_edits,
            ),
        )
        for (left_score, left, source_left, left_edits), (
            right_score,
            right,
            source_right,
            right_edits,
        ) in extension_pairs
        if left + right >= min_words and left_score + right_score >= -1e-9
    ]
    return max(passages)[1] if passages else None


def _covers_anchor(
    alignment: Alignment, words: Sequence[int], source: Sequence[int], anchor: Anchor
) -> bool:
    """Return whether an alignment covers an anchor and the entire run of matching words that follows it."""
    pos, source_pos = anchor
    if not alignment.start <= pos < alignment.end:
        return False
    projected_end = source_pos + alignment.end - pos
    if (
        alignment.end == len(words)
        or projected_end >= len(source)
        or words[alignment.end] != source[projected_end]
    ):
        return True
    return words[pos : alignment.end] != source[source_pos:projected_end]


def find_chain_passages(
    words: Sequence[int],
    source: Sequence[int],
    chain: Sequence[Anchor],
    min_words: int,
    min_identity: float,
    max_gap_edits: int,
    thorough: bool,
    truncation: TruncationFlags = TruncationFlags(),
) -> list[Alignment]:
    """Return the alignments along ``chain`` that span at least ``min_words`` words.

    If ``thorough`` is set, also search for a passage through each anchor that is not yet covered.
    """
    alignments = align_chain(
        words, source, chain, min_identity, max_gap_edits, truncation
    )
    passages = [
        alignment
        for alignment in alignments
        if alignment.end - alignment.start >= min_words
    ]
    for anchor in chain if thorough else ():
        is_uncovered = not any(
            _covers_anchor(alignment, words, source, anchor) for alignment in passages
        )
        if is_uncovered and (
            passage := find_passage_through_anchor(
                words, source, anchor, min_words, min_identity
            )
        ):
            passages.append(passage)
    return passages
