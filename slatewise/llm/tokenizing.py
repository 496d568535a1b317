"""Text encoding with the ``tokenizers`` library, deduplicated and cached to avoid re-encoding repeated words.

A text is split into *segments* at positions that are pre-token boundaries regardless of the wider context: before
whitespace that follows a non-whitespace character, and before punctuation that follows a letter or digit. A segment is
almost always a single pre-token, and a text's token ids are the concatenation of its segments' ids.
"""

import os
from collections.abc import Sequence
from itertools import chain, product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from slatewise.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    get_lengths,
    lengths_to_offsets,
)
from slatewise.llm.words import WHITE_SPACE, byte_class

_PUNCTUATION = byte_class(b",.;:!?")

# Matches UTF-8 bytes: a space or newline followed by ASCII or Latin-1 letters. Byte-level vocabularies represent the
# leading whitespace as one of the two markers below.
_PLAIN_WORD_PATTERN = r"^[ \n](?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"
_WHITESPACE_MARKERS = ("Ġ", "Ċ")

_WORDS_PER_TEXT = 128
_TEXTS_PER_CALL = 128

# Together, these limits cap each worker's cache at about 80 MB.
_MAX_CACHED_SEGMENTS = 340_000
_MAX_CACHED_SEGMENT_BYTES = 32

# Samples of every character class that affects segmentation. Tokenizers are validated on all their triples before use.
_PROBE_PARTS = ("a", "É", "7", "'", "s", ".", ",", "-", " ", "\n", "\u00a0", "語")


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _build_suffix_table(characters: Sequence[str]) -> np.ndarray:
    """Build a lookup table of whether one of ``characters`` may end at a position, indexed by the two prior bytes."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


_AFTER_SPACE = _build_suffix_table(
    ["\u180e", *filter(str.isspace, map(chr, range(0x3001)))]
)
# The dotted capital I is not treated as a letter because its lowercase form ends in a combining mark.
_AFTER_LETTER = _build_suffix_table(
    [*"0123456789", *[c for c in map(chr, range(0x500)) if c.lower().isalpha()]]
)


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all ``texts`` as UTF-8 bytes, and the offset of each text's first segment."""
    data, text_offsets = get_bytes_and_offsets(texts)
    candidates = np.flatnonzero((WHITE_SPACE | _PUNCTUATION).take(data))
    prev_bytes = data.take(candidates - 2, mode="clip"), data.take(
        candidates - 1, mode="clip"
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        WHITE_SPACE[data[candidates]],
        ~_AFTER_SPACE[prev_bytes],
        _AFTER_LETTER[prev_bytes],
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


class SegmentSizes(NamedTuple):
    """Character and token counts per segment. Text ``i`` spans segments ``offsets[i]`` up to ``offsets[i + 1]``."""

    characters: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache: dict[bytes, bytes] = {}
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        # A vocabulary marks word boundaries with either a suffix on the last token or leading whitespace on the first.
        self._word_end = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._is_mark = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._is_mark[token_id] = (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_WHITESPACE_MARKERS)
            )

    def _ask_library(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` with the underlying tokenizer. Return all token ids and each text's start offset."""
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            strings = [
                text.decode(errors="replace")
                for text in texts[start : start + _TEXTS_PER_CALL]
            ]
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        return np.fromiter(chain.from_iterable(ids), self.id_type), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _ask_about_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Like ``_ask_library``, but twice as fast: encode concatenated words, then split the ids at word markers."""
        chunks = [
            b"".join(words[start : start + _WORDS_PER_TEXT])
            for start in range(0, len(words), _WORDS_PER_TEXT)
        ]
        ids, _ = self._ask_library(chunks)
        marker_indices = np.flatnonzero(self._is_mark[ids])
        if len(marker_indices) != len(words):
            return self._ask_library(words)
        return ids, (
            np.append(0, marker_indices + 1)
            if self._word_end
            else np.append(marker_indices, len(ids))
        )

    def _ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        segments = distinct_segments.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._cache.get, segments), object, len(segments))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        is_word = pc.match_substring_regex(
            distinct_segments.take(cache_misses), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for indices, encode_fn in (
            (cache_misses[is_word], self._ask_about_words),
            (cache_misses[~is_word], self._ask_library),
        ):
            ids[indices] = to_binary_array(*encode_fn(segments[indices])).to_numpy(
                zero_copy_only=False
            )

        cacheable = cache_misses[
            get_lengths(distinct_segments)[cache_misses] <= _MAX_CACHED_SEGMENT_BYTES
        ]
        # Evict the newest entries first, since frequent segments tend to be cached early.
        for _ in range(
            min(
                len(self._cache),
                len(self._cache) + len(cacheable) - _MAX_CACHED_SEGMENTS,
            )
        ):
            self._cache.popitem()
        self._cache.update(zip(segments[cacheable], ids[cacheable]))
        return pa.array(ids, pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts``, with ``end_id`` after each text, and each text's start offset."""
        segments, segment_offsets = split_segments(texts)
        dict_encoded = pc.dictionary_encode(segments)
        data, offsets = get_bytes_and_offsets(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = offsets[segment_offsets] // self.id_type.itemsize
        return np.insert(
            data.view(self.id_type), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def measure(self, texts: pa.Array) -> SegmentSizes:
        """Return the character and token counts of every segment of ``texts``, which must be valid UTF-8."""
        segments, segment_offsets = split_segments(texts)
        dict_encoded = pc.dictionary_encode(segments)
        char_counts = pc.utf8_length(
            dict_encoded.dictionary.view(pa.string())
        ).to_numpy()
        token_counts = (
            get_lengths(self._ids_of(dict_encoded.dictionary)) // self.id_type.itemsize
        )
        indices = dict_encoded.indices.to_numpy()
        return SegmentSizes(
            char_counts[indices], token_counts[indices], segment_offsets
        )

    def respects_cuts(self) -> bool:
        """Return whether splitting a probe text into segments preserves its pre-tokens and token ids."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = "".join(
            chain.from_iterable(product(_PROBE_PARTS, repeat=3))
        ) + " a ".join([*added_tokens, ""])
        pre_tokenizer = self._tokenizer.pre_tokenizer
        segments = split_segments(pa.array([probe]))[0].to_pylist()

        def tokenize(parts: list[bytes]) -> tuple[list[str], list[int]]:
            pre_tokens = [
                text
                for part in parts
                for text, _ in pre_tokenizer.pre_tokenize_str(part.decode())
            ]
            return pre_tokens, self._ask_library(parts)[0].tolist()

        return pre_tokenizer is not None and tokenize(segments) == tokenize(
            [probe.encode()]
        )


class SharedEncoder:
    """Broadcasts a tokenizer file to executors. Each Python worker reuses its ``Encoder`` and cache across tasks."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        encoder = Encoder(definition)
        if not encoder.respects_cuts():
            raise ValueError(
                f"The pre-tokens of {tokenizer_file} reach across white space or punctuation"
            )
        self.id_type = encoder.id_type
        self._state = spark.sparkContext.broadcast({"definition": definition})

    def local(self) -> Encoder:
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]
