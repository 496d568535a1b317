"""The lattice of all segmentations of a word into pieces from a subword vocabulary (Kudo, 2018)."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from slatewise.llm.arrays import get_bytes_and_offsets, lengths_to_offsets


def read_vocabulary(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Return a SentencePiece model's pieces as bytes, along with their probabilities.

    The word boundary marker is replaced by a space. Unigram scores are log probabilities. BPE scores are integers that
    only rank the pieces, so they are converted to probabilities with Zipf's law. Every single byte is included as a
    fallback piece, so any word can be segmented.
    """
    model = SentencePieceProcessor(model_file=model_file)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in reserved_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if (scores == scores.round()).all():
        scores = -np.log(np.searchsorted(np.sort(-scores), -scores, side="right"))
    weights = defaultdict(
        float, {bytes([byte]): np.exp(scores.min()) / 256 for byte in range(256)}
    )
    for piece_id, score in zip(ids, scores):
        piece = model.id_to_piece(piece_id).replace("▁", " ").encode()
        if b" " not in piece[1:]:
            weights[piece] += np.exp(score)
    return list(weights), np.array(list(weights.values())) / sum(weights.values())


class _LatticeEdges(NamedTuple):
    """Lattice edges for ``words`` of equal length. Node ``p * len(words) + w`` is byte offset ``p`` of word ``w``."""

    words: np.ndarray
    origin: np.ndarray
    target: np.ndarray
    piece: np.ndarray


def _forward_pass(
    origin: np.ndarray, target: np.ndarray, log_weight: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the log of the total weight of all paths to each node, advancing all words one byte at a time."""
    order = np.argsort(target, kind="stable")
    origin = origin[order]
    log_weight = log_weight[order]
    offsets = lengths_to_offsets(np.bincount(target))
    log_total = np.zeros(len(offsets) - 1)
    for node in range(n_words, len(log_total), n_words):
        incoming = slice(offsets[node], offsets[node + n_words])
        paths = log_total[origin[incoming]] + log_weight[incoming]
        log_total[node : node + n_words] = np.logaddexp.reduceat(
            paths, offsets[node : node + n_words] - offsets[node]
        )
    return log_total


class Lattice:
    """Matches vocabulary pieces within words using a trie. Each word is prefixed with a space before segmentation."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        # Position ``s - 1`` holds the transition into state ``s``, encoded as ``256 * parent_state + byte``.
        self._steps = pd.Index(
            [256 * state_by_prefix[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[state_by_prefix[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    def _edges(self, words: pa.Array) -> Iterator[_LatticeEdges]:
        data, offsets = get_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            spaces = np.full(len(indices), ord(" "), np.uint8)
            word_bytes = np.concatenate(
                [spaces, data[offsets[indices] + np.arange(length)[:, None]].ravel()]
            )
            origin = target = np.arange(len(word_bytes))
            state, edges = np.zeros_like(origin), []
            while len(origin):
                state = self._steps.get_indexer(256 * state + word_bytes[target]) + 1
                target = target + len(indices)
                piece = self._piece_at[state]
                matched = np.flatnonzero(piece >= 0)
                active = np.flatnonzero((state > 0) & (target < len(word_bytes)))
                edges.append((origin[matched], target[matched], piece[matched]))
                origin = origin[active]
                target = target[active]
                state = state[active]
            yield _LatticeEdges(indices, *map(np.concatenate, zip(*edges)))

    def log_marginals(
        self, words: pa.Array, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        marginals = np.zeros(len(words))
        for indices, origin, target, piece in self._edges(words):
            marginals[indices] = _forward_pass(
                origin, target, log_probabilities[piece], len(indices)
            )[-len(indices) :]
        return marginals

    def expected_uses(
        self, words: pa.Array, counts: np.ndarray, log_probabilities: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighting words by ``counts``."""
        piece_counts = np.zeros(len(log_probabilities))
        for indices, origin, target, piece in self._edges(words):
            log_weight = log_probabilities[piece]
            last_node = target.max()
            forward = _forward_pass(origin, target, log_weight, len(indices))
            backward = _forward_pass(
                last_node - target, last_node - origin, log_weight, len(indices)
            )[::-1]
            log_scale = np.log(counts[indices]) - forward[-len(indices) :]
            posterior = np.exp(
                forward[origin]
                + log_weight
                + backward[target]
                + log_scale[origin % len(indices)]
            )
            piece_counts += np.bincount(piece, posterior, len(piece_counts))
        return piece_counts
