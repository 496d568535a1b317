"""Vectorised word tokenisation and hashing. By default, words are delimited by ASCII whitespace."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from slatewise.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    splitmix64,
    lengths_to_offsets,
    ranges,
)
from slatewise.llm.documents import text_or_empty


def byte_class(members: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = byte_class(b" \t\n\v\f\r")

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


class Words:
    """The words of ``texts``, ASCII-lower-cased and indexed consecutively across all texts.

    The words of text ``i`` have indices ``offsets[i]:offsets[i + 1]``. ``starts`` and ``lengths`` are byte offsets and
    byte lengths within ``data``, where text ``i`` starts at ``text_offsets[i]``.
    """

    def __init__(self, texts: pa.Array, separators: np.ndarray = WHITE_SPACE):
        self.data, self.text_offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
        self._inside = ~separators.take(self.data)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.lengths = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.text_numbers = np.repeat(np.arange(len(texts)), self.counts)

    def spellings(self) -> pa.Array:
        return to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.lengths)
        )

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``stem_bytes`` bytes."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        u64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = splitmix64(
            u64_windows[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * ranges(np.ones_like(long_words), extra_chunks)
        chunks = (
            u64_windows[self.starts[word_idx] + chunk_offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            splitmix64(splitmix64(chunks) + chunk_offsets.view(np.uint64)),
        )
        return hashes

    def has_room(self, length: int) -> np.ndarray:
        """Return a mask of the words at which an n-gram of ``length`` words can start and stay within its text."""
        return (
            np.arange(len(self.starts)) + length <= self.offsets[1:][self.text_numbers]
        )
