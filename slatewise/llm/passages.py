"""Find and remove passages that are exact or near duplicates of a passage in an earlier document.

1. *Seed.* Winnowing (Schleimer et al., 2003) selects word n-grams such that identical spans select the same ones.
   Each is joined to its first occurrence in the corpus, so a passage in n documents gives n matches, not n squared.
2. *Chain.* The matches between two documents are grouped into collinear chains, with a gap penalty.
3. *Align.* The words around each chain are fetched and aligned to get the passage's boundaries and edit count.
   The context is extended for as long as an alignment reaches its edge.
4. *Find remaining exact duplicates.* A passage whose seeds all first occurred in other, shorter quotations has no
   match to its own earlier copy. So in uncovered text made of shared seeds, every minimum-length n-gram is compared.
5. *Seed densely.* Frequent edits can destroy every winnowed seed. So in text that is still uncovered, every n-gram of
   the length guaranteed to stay unedited is a seed: four words, for 50 words at an identity of 0.8. Its first
   occurrence may be only a short quotation, so it is compared with every distinct context in which it occurred earlier.
   Text sketches first filter out the occurrences that cannot share a passage with any other.

Documents are ordered by id, nulls first. Rows with the same id are one document if their texts are equal, and
are otherwise ordered by a hash of the text. Words are compared by hash, with A to Z lower-cased.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise, product
from math import ceil
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from slatewise.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    get_lengths,
    to_list_array,
    splitmix64,
    lengths_to_offsets,
    ranges,
    find_representative_indices,
    to_python_lists,
    rebatch_by_key,
)
from slatewise.llm.buckets import (
    BUCKETED_SCHEMA,
    LOCATION_FIELDS,
    to_records,
    hash_to_bucket,
    partition_records,
    map_buckets,
    get_location_columns,
    get_sort_keys,
)
from slatewise.llm.chaining import (
    Alignment,
    Anchor,
    TruncationFlags,
    TruncatedContextError,
    find_collinear_chains,
    intact_words,
    max_passage_edits,
    find_chain_passages,
)
from slatewise.llm.contexts import ContextMatcher
from slatewise.llm.documents import (
    wrap_in_struct,
    map_slices,
    text_digest,
    select_texts,
)
from slatewise.llm.scratch import keeps_only_its_result
from slatewise.llm.screening import find_candidate_pairs
from slatewise.llm.sieve import (
    PACKED_SCHEMA,
    pack,
    approx_semi_join,
    find_repeated_occurrences,
    build_membership_filter,
)
from slatewise.llm.sketches import (
    FOLLOWS,
    OCCURRENCE_DTYPE,
    OPENS,
    SERVES,
    SHUFFLED_WORD_BYTES,
    PassageLimits,
    find_candidate_occurrences,
)
from slatewise.llm.words import Words
from slatewise.operators.frames import alias_columns
from slatewise.operators.keyed import distinct_rows, lookup
from slatewise.workspace import materialize, materialize_measured, use_every_core

_DOCUMENT = ["doc_id", "digest"]
_SOURCE = ["source_doc_id", "source_digest"]
_MATCH_SCHEMA = "doc_id long, digest int, position int, source_doc_id long, source_digest int, source_position int"

# Words are fetched for alignment in blocks, so that a long document is not copied to every chain that touches it.
_BLOCK_WORDS = 128

# Each additional fetch rescans the texts, so the flank grows by this factor per iteration.
_FLANK_GROWTH = 32

# Occurrences of a frequent seed are split into groups of about this size. Every pair of groups is compared in a task.
_GROUP_CONTEXTS = 2_048

# Contexts of nearby seeds overlap, so seeds within a block of this many words share one stored excerpt.
_EXCERPT_WORDS = 1_024

# Exploded contexts are many times larger than their excerpts. Each shuffle is capped at this multiple of the excerpt
# size, or at the floor if that is larger. The last value is the target size per task.
_SHUFFLED_EXCERPTS = 3
_SHUFFLE_FLOOR_BYTES = 64 << 20
_TASK_CONTEXT_BYTES = 24 << 20

# Approximate bytes of text per bucket, for dense seeds and for winnowed seeds respectively.
_BUCKET_BYTES = 4 << 20
_SPARSE_BUCKET_BYTES = 16 << 20

# ``is_inner`` flags an occurrence between a seed's first and last in its batch. ``leads`` then flags that first one.
_SEED_DTYPE = np.dtype(
    [("seed", "i8"), *LOCATION_FIELDS, ("is_inner", "?"), ("leads", "?")]
)


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and seeding parameters for passage deduplication.

    A passage has at least ``min_words`` words, and edits in at most ``1 - min_identity`` of them.

    A seed is the minimum-hash n-gram among ``window`` consecutive n-grams of ``seed_words`` words. Seeds are chained
    across gaps of up to about ``max_gap`` words, and alignments are merged across ``max_bridge`` unmatched words. These
    sparse seeds are only a cheap first pass. Text they miss is searched with seeds of length ``intact_words``.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    window: int = 18
    max_gap: int = 100
    max_bridge: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.seed_words, self.window) < 1
            or self.sure_words > self.min_words
            or not 0 < self.min_identity <= 1
        ):
            raise ValueError(
                "A window of seeds must fit into a passage, and the identity be above 0 and at most 1"
            )

    @property
    def sure_words(self) -> int:
        """The minimum length at which an unedited span is guaranteed to contain a seed."""
        return self.seed_words + self.window - 1

    @property
    def intact_words(self) -> int:
        """The length of the unedited span that every passage is guaranteed to contain."""
        return intact_words(self.min_words, self.min_identity)

    @property
    def fewest_seeds(self) -> int:
        """The minimum number of unedited n-grams of ``seed_words`` words in a passage, clamped to at least 1."""
        length = self.seed_words
        return max(
            ceil(
                self.min_words * (1 - length * (1 - self.min_identity))
                - length
                + 1
                - 1e-6
            ),
            1,
        )

    @property
    def reach(self) -> int:
        """How far a passage under twice the minimum length can extend from one of its seeds, in either document."""
        return 2 * self.min_words + max_passage_edits(self.min_words, self.min_identity)


def _hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position, wrapping around at the end."""
    width = 1
    while step := min(width, length - width):
        hashes = splitmix64(hashes) + np.roll(hashes, -step)
        width = width + step
    return hashes


def _sliding_reduce(
    ufunc: np.ufunc, values: np.ndarray, length: int, direction: int = 1
) -> np.ndarray:
    """Reduce the window of ``length`` values from each position, forwards or backwards, with an idempotent ufunc."""
    width = 1
    while step := min(width, length - width):
        values = ufunc(values, np.roll(values, -direction * step))
        width = width + step
    return values


def _get_word_locations(
    batch: pa.RecordBatch, words: Words, indices: np.ndarray
) -> dict:
    """Return the document key and the ``position`` within that document for each word index."""
    row = words.text_numbers[indices]
    return {name: batch[name].take(row) for name in _DOCUMENT} | {
        "position": indices - words.offsets[row]
    }


def _winnow(batch: pa.RecordBatch, rules: PassageConfig) -> dict:
    words = Words(batch["text"])
    seeds = _hash_ngrams(words.hashes(), rules.seed_words) | 1
    window_min = np.where(
        words.has_room(rules.sure_words),
        _sliding_reduce(np.minimum, seeds, rules.window),
        0,
    )
    selected = np.flatnonzero(
        seeds == _sliding_reduce(np.maximum, window_min, rules.window, -1)
    )
    return _get_word_locations(batch, words, selected) | {
        "seed": seeds[selected].view(np.int64)
    }


def _find_repeated_seeds(
    seeds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of records with a duplicate seed and, for each, of that seed's first and last occurrence."""
    group_ids = find_representative_indices(seeds["seed"])
    rows = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    rows = rows[
        np.lexsort([*get_sort_keys(seeds.take(rows), LOCATION_FIELDS), group_ids[rows]])
    ]
    starts = np.flatnonzero(np.diff(group_ids[rows], prepend=-1))
    sizes = np.diff(starts, append=len(rows))
    return (
        rows,
        np.repeat(rows[starts], sizes),
        np.repeat(rows[starts + sizes - 1], sizes),
    )


def _partition_seeds(
    batch: pa.RecordBatch, pick_seeds: partial, n_buckets: int
) -> dict:
    """Hash-partition seeds into buckets, spreading inner occurrences evenly to avoid skew from frequent seeds."""
    seeds = to_records(pick_seeds(batch), _SEED_DTYPE)
    (rows, first, last), buckets = _find_repeated_seeds(seeds), hash_to_bucket(
        splitmix64(seeds["seed"].view(np.uint64)), n_buckets
    )
    is_inner = (rows != first) & (rows != last)
    seeds["is_inner"][rows[is_inner]] = seeds["leads"][first[is_inner]] = True
    buckets[rows[is_inner]] = rows[is_inner] * n_buckets // max(len(seeds), 1)
    return partition_records(seeds, buckets)


def _pair_with_first_occurrence(seeds: np.ndarray) -> dict:
    outer = seeds.take(np.flatnonzero(~seeds["is_inner"]))
    rows, first, last = _find_repeated_seeds(outer)
    is_shared = np.any(
        [outer[name][first] != outer[name][last] for name in ("has_id", *_DOCUMENT)],
        axis=0,
    )
    order = np.flatnonzero(is_shared)[np.argsort(rows[is_shared])]
    records = np.concatenate(
        [outer.take(rows[order]), seeds.take(np.flatnonzero(seeds["is_inner"]))]
    )
    source_indices = pa.array(np.arange(len(records)), mask=records["is_inner"].copy())
    sources = pa.record_batch(
        get_location_columns(outer.take(first[order]), "source_")
    ).take(source_indices)
    seed = pa.array(
        records["seed"].copy(), mask=~(records["is_inner"] | records["leads"])
    )
    return (
        get_location_columns(records)
        | dict(zip(sources.column_names, sources.columns))
        | {"seed": seed}
    )


@keeps_only_its_result
def _match_outer_occurrences(
    texts: DataFrame, pick_seeds: partial, n_buckets: int
) -> DataFrame:
    """Match outer occurrences to the first occurrence of their seed, leaving the source of inner ones null.

    Inner occurrences and those flagged ``leads`` keep their ``seed`` as a join key.
    """
    bucketed = map_slices(
        texts,
        partial(_partition_seeds, pick_seeds=pick_seeds, n_buckets=n_buckets),
        BUCKETED_SCHEMA,
    )
    return map_buckets(
        bucketed,
        _SEED_DTYPE,
        _pair_with_first_occurrence,
        f"{_MATCH_SCHEMA}, seed long",
    )


@keeps_only_its_result
def _match_inner_occurrences(outer: DataFrame) -> DataFrame:
    source_cols = [*_SOURCE, "source_position"]
    sources = (
        outer.filter("seed is not null and source_position is not null")
        .select("seed", *source_cols)
        .distinct()
    )
    inner = outer.filter("source_position is null").drop(*source_cols)
    return lookup(inner, sources.hint("shuffle_hash"), ["seed"], "inner")


def _match_to_first_occurrence(
    texts: DataFrame, pick_seeds: partial, n_buckets: int = 1
) -> DataFrame:
    """Join every occurrence of a seed shared by multiple documents to that seed's first occurrence."""
    outer = _match_outer_occurrences(texts, pick_seeds, n_buckets)
    return (
        outer.filter("source_position is not null")
        .unionByName(_match_inner_occurrences(outer))
        .drop("seed")
    )


def _drop_self_matches(matches: DataFrame) -> DataFrame:
    return matches.filter("not (doc_id <=> source_doc_id and digest = source_digest)")


def _downsample_anchors(here: list[int], there: list[int], window: int) -> list[Anchor]:
    """Keep the first anchor per window and source position.

    A run of one repeated word has the same seed at every position, and one anchor per window is enough to align it.
    """
    descending = sorted(zip(here, there), reverse=True)
    return list(
        {
            (position // window, source): (position, source)
            for position, source in descending
        }.values()
    )


def _build_chains(matches: DataFrame, rules: PassageConfig) -> DataFrame:
    def chain_anchors(batch: pa.RecordBatch) -> dict:
        anchor_lists = map(
            partial(_downsample_anchors, window=rules.window),
            to_python_lists(batch["here"]),
            to_python_lists(batch["there"]),
        )
        results = [
            (row, *zip(*chain))
            for row, row_anchors in enumerate(anchor_lists)
            for chain in find_collinear_chains(row_anchors, rules.max_gap)
        ]
        rows, here, there = zip(*results)
        return {
            name: batch[name].take(list(rows)) for name in (*_DOCUMENT, *_SOURCE)
        } | {"here": here, "there": there}

    anchors = F.collect_list(F.struct("position", "source_position")).alias("anchors")
    pairs = _drop_self_matches(matches).groupBy(*_DOCUMENT, *_SOURCE).agg(anchors)
    pairs = pairs.selectExpr(
        *_DOCUMENT,
        *_SOURCE,
        "anchors.position as here",
        "anchors.source_position as there",
    )
    schema = "doc_id long, digest int, source_doc_id long, source_digest int, here array<int>, there array<int>"
    chains = map_slices(pairs, chain_anchors, schema, "here", 1 << 16)
    return materialize(chains.withColumn("chain", F.monotonically_increasing_id()))[0]


def _split_into_word_blocks(batch: pa.RecordBatch) -> dict:
    words = Words(batch["text"])
    n_blocks = -(-words.counts // _BLOCK_WORDS)
    starts = np.repeat(words.offsets[:-1], n_blocks) + _BLOCK_WORDS * ranges(
        np.zeros_like(n_blocks), n_blocks
    )
    hashes = words.hashes().astype(np.uint32)
    return _get_word_locations(batch, words, starts) | {
        "hashes": to_binary_array(hashes, np.append(starts, len(hashes)))
    }


def _fetch_chain_words(chains: DataFrame, texts: DataFrame, flank: int) -> DataFrame:
    """Fetch each chain's ``words`` and ``source_words`` as 4-byte hashes, plus ``flank`` words on either side."""

    def build_range(name: str, key_cols: list[str], anchor_col: str) -> Column:
        key = [F.col(column).alias(alias) for column, alias in zip(key_cols, _DOCUMENT)]
        begin = F.greatest(F.array_min(anchor_col) - flank, F.lit(0))
        end = F.array_max(anchor_col) + flank
        return F.struct(
            F.lit(name).alias("side"), *key, begin.alias("begin"), end.alias("end")
        )

    sides = F.array(
        build_range("words", _DOCUMENT, "here"),
        build_range("source_words", _SOURCE, "there"),
    )
    block_keys = chains.select("chain", F.inline(sides)).withColumn(
        "position",
        F.explode(
            F.expr(f"sequence(begin - begin % {_BLOCK_WORDS}, end - 1, {_BLOCK_WORDS})")
        ),
    )
    chain_texts = approx_semi_join(
        texts, chains.select(*_DOCUMENT).union(chains.select(*_SOURCE)), _DOCUMENT
    )
    blocks = map_slices(
        chain_texts,
        _split_into_word_blocks,
        "doc_id long, digest int, position int, hashes binary",
    )
    trimmed = F.expr(
        "substring(hashes, 4 * greatest(begin - position, 0) + 1, 4 * (end - greatest(begin, position)))"
    )
    chain_blocks = lookup(
        block_keys, blocks, [*_DOCUMENT, "position"], "inner"
    ).withColumn("hashes", trimmed)

    def collect_sorted(name: str) -> Column:
        side_blocks = F.collect_list(
            F.when(F.col("side") == name, F.struct("position", "hashes"))
        )
        return F.sort_array(side_blocks)["hashes"].alias(name)

    return chain_blocks.groupBy("chain").agg(
        collect_sorted("words"), collect_sorted("source_words")
    )


def _concat_blocks(blocks: pa.Array) -> list[memoryview]:
    data, offsets = get_bytes_and_offsets(blocks.flatten())
    words = memoryview(data).cast("I")
    bounds = offsets[lengths_to_offsets(get_lengths(blocks))] // 4
    return [words[start:end] for start, end in pairwise(bounds.tolist())]


def _align_batch(
    batch: pa.RecordBatch,
    rules: PassageConfig,
    flank: int,
    thorough: bool,
    is_pooled: bool,
) -> dict:
    """Return one row per passage, plus a row of anchors (``here``, ``there``) per chain that needs more context."""
    results = []
    limits = (rules.min_words, rules.min_identity, rules.max_bridge)
    inputs = (
        to_python_lists(batch["here"]),
        to_python_lists(batch["there"]),
        _concat_blocks(batch["words"]),
        _concat_blocks(batch["source_words"]),
    )
    for row, (here, there, words, source) in enumerate(zip(*inputs)):
        base, source_base = max(min(here) - flank, 0), max(min(there) - flank, 0)
        anchors = [
            (pos - base, source_pos - source_base)
            for pos, source_pos in zip(here, there)
        ]
        end_truncated = (
            base + len(words) == max(here) + flank,
            source_base + len(source) == max(there) + flank,
        )
        truncation = TruncationFlags((base > 0, source_base > 0), end_truncated)
        for chain in (
            find_collinear_chains(anchors, rules.max_gap) if is_pooled else [anchors]
        ):
            try:
                for passage in find_chain_passages(
                    words, source, chain, *limits, thorough, truncation
                ):
                    results.append(
                        (
                            row,
                            *map(
                                add, passage, (base, base, source_base, source_base, 0)
                            ),
                            None,
                            None,
                        )
                    )
            except TruncatedContextError:
                results.append(
                    (row, *[None] * 5, *np.add(chain, (base, source_base)).T.tolist())
                )
    rows = np.array([result[0] for result in results], np.int64)
    columns = {
        name: [result[i] for result in results]
        for i, name in enumerate((*Alignment._fields, "here", "there"), 1)
    }
    return {name: batch[name].take(rows) for name in (*_DOCUMENT, *_SOURCE)} | columns


@keeps_only_its_result
def _align_matches(
    texts: DataFrame, matches: DataFrame, rules: PassageConfig, thorough: bool = False
) -> DataFrame:
    fields_ddl = (
        ", ".join(f"{name} int" for name in Alignment._fields)
        + ", here array<int>, there array<int>"
    )
    schema = (
        f"doc_id long, digest int, source_doc_id long, source_digest int, {fields_ddl}"
    )
    chains = _build_chains(matches, rules)
    finished = []
    flank = rules.reach if thorough else rules.min_words + rules.sure_words
    while True:
        align = partial(
            _align_batch,
            rules=rules,
            flank=flank,
            thorough=thorough,
            is_pooled=bool(finished),
        )
        aligned = map_slices(
            _fetch_chain_words(chains, texts, flank).join(chains, "chain"),
            align,
            schema,
            "words",
            1 << 13,
        )
        aligned, counts = materialize_measured(aligned, unfinished=F.count("here"))
        finished.append(aligned.filter("here is null").drop("here", "there"))
        if not counts["unfinished"]:
            return reduce(DataFrame.unionByName, finished)

        # Periodic text has many chains per document pair. Merge them so that they share one copy of the words.
        anchors = F.flatten(F.collect_list(F.arrays_zip("here", "there"))).alias(
            "anchors"
        )
        merged = (
            aligned.filter("here is not null")
            .groupBy(*_DOCUMENT, *_SOURCE)
            .agg(anchors)
        )
        merged = merged.select(*_DOCUMENT, *_SOURCE, "anchors.here", "anchors.there")
        chains, _ = materialize(
            merged.withColumn("chain", F.monotonically_increasing_id())
        )
        flank *= _FLANK_GROWTH


def _build_span_mask(
    words: Words, starts: pa.Array, ends: pa.Array | None = None
) -> np.ndarray:
    """Return a mask of the words in each text's ``[start, end)`` spans. Without ``ends``, each span is one word."""
    text_offsets = np.repeat(words.offsets[:-1], get_lengths(starts))
    span_starts = text_offsets + starts.flatten().to_numpy()
    span_ends = (
        span_starts + 1 if ends is None else text_offsets + ends.flatten().to_numpy()
    )
    edges = np.concatenate([span_starts, span_ends])
    order = np.argsort(edges)
    depths = lengths_to_offsets(np.where(order < len(span_starts), 1, -1))
    return np.repeat(
        depths > 0, np.diff(edges[order], prepend=0, append=len(words.starts))
    )


def _find_uncovered_ngrams(batch: pa.RecordBatch, rules: PassageConfig) -> dict:
    """Select as seeds the minimum-length n-grams with a shared seed in every window and at least one uncovered word."""
    words = Words(batch["text"])
    has_shared = _sliding_reduce(
        np.logical_or, _build_span_mask(words, batch["shared"]), rules.window
    )
    all_shared = _sliding_reduce(
        np.logical_and, has_shared, rules.min_words - rules.sure_words + 1
    )
    covered = _sliding_reduce(
        np.logical_and,
        _build_span_mask(words, batch["starts"], batch["ends"]),
        rules.min_words,
    )
    selected = np.flatnonzero(words.has_room(rules.min_words) & all_shared & ~covered)
    seeds = _hash_ngrams(words.hashes(), rules.min_words)[selected]
    return _get_word_locations(batch, words, selected) | {"seed": seeds.view(np.int64)}


def _collect_spans(passages: DataFrame) -> DataFrame:
    return passages.groupBy(*_DOCUMENT).agg(
        *[F.collect_list(edge).alias(f"{edge}s") for edge in ("start", "end")]
    )


def _join_texts(texts: DataFrame, notes: DataFrame) -> DataFrame:
    """Join a materialized per-document table to its texts, filtering out most other texts before the shuffle."""
    return lookup(
        approx_semi_join(texts, notes, _DOCUMENT),
        notes.hint("shuffle_hash"),
        _DOCUMENT,
        "inner",
    )


@keeps_only_its_result
def _find_remaining_exact_passages(
    texts: DataFrame,
    matches: DataFrame,
    aligned: DataFrame,
    rules: PassageConfig,
    n_buckets: int,
) -> DataFrame:
    shared = matches.groupBy(*_DOCUMENT).agg(F.collect_list("position").alias("shared"))
    candidates = shared.filter(
        F.size("shared") >= (rules.min_words - rules.seed_words + 1) // rules.window
    )
    candidates, _ = materialize(lookup(candidates, _collect_spans(aligned), _DOCUMENT))
    candidate_texts = _join_texts(texts, candidates)
    duplicates = _drop_self_matches(
        _match_to_first_occurrence(
            candidate_texts, partial(_find_uncovered_ngrams, rules=rules), n_buckets
        )
    )

    # Periodic text matches one source n-gram at many positions. The first and last overlapping matches cover them all.
    overlapping = duplicates.groupBy(
        *_DOCUMENT,
        *_SOURCE,
        "source_position",
        F.floor(F.col("position") / rules.min_words),
    )
    endpoints = F.array_distinct(F.array(F.min("position"), F.max("position"))).alias(
        "positions"
    )
    duplicates = overlapping.agg(endpoints).withColumn(
        "position", F.explode("positions")
    )

    # Merge n-grams at consecutive positions in both documents into one passage (gaps and islands).
    diagonal_key = [*_DOCUMENT, *_SOURCE, "shift"]
    island_id = F.col("position") - F.dense_rank().over(
        Window.partitionBy(*diagonal_key).orderBy("position")
    )
    start = F.min("position").alias("start")
    end = (F.max("position") + rules.min_words).alias("end")
    return (
        duplicates.withColumn("shift", F.col("source_position") - F.col("position"))
        .withColumn("stretch", island_id)
        .groupBy(*diagonal_key, "stretch")
        .agg(start, end)
        .selectExpr(
            "* except (shift, stretch)",
            "start + shift source_start",
            "end + shift source_end",
            "0 edits",
        )
    )


def _pack_seeds(batch: pa.RecordBatch, rules: PassageConfig, n_buckets: int) -> dict:
    """Pack all seeds, flagging those within ``reach`` of an uncovered seed as queries against earlier documents."""
    words = Words(batch["text"])
    length = rules.seed_words
    in_bounds = words.has_room(length)
    uncovered = in_bounds & ~_sliding_reduce(
        np.logical_and, _build_span_mask(words, batch["starts"], batch["ends"]), length
    )
    is_query = np.roll(
        _sliding_reduce(np.logical_or, uncovered, 2 * rules.reach + 1), rules.reach
    )
    is_query &= np.repeat(
        np.diff(np.searchsorted(np.flatnonzero(uncovered), words.offsets)) > 0,
        words.counts,
    )
    n_seeds = (words.counts - length + 1).clip(0)
    doc_numbers = np.repeat(batch["number"].to_numpy(), n_seeds)
    positions = ranges(np.zeros_like(n_seeds), n_seeds)
    return pack(
        _hash_ngrams(words.hashes(), length)[in_bounds],
        doc_numbers,
        positions,
        is_query[in_bounds],
        n_buckets,
    )


def _dense_region_mask(
    at: np.ndarray, min_seeds: int, rules: PassageConfig
) -> np.ndarray:
    """Return a mask of the sorted positions that lie in a run of at least ``min_seeds`` dense enough for a passage."""
    length = rules.seed_words
    index = np.arange(len(at))
    seeds_per_word = 1 - length * (1 - rules.min_identity)
    surplus = index - seeds_per_word * np.cumsum(
        np.diff(at, prepend=0).clip(max=1 << 16)
    )
    prefix_min = np.minimum.accumulate(surplus)
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1][min_seeds - 1 :]
    starts = np.flatnonzero(
        suffix_max - prefix_min[: len(suffix_max)]
        >= length * (seeds_per_word - 1) - 1e-3
    )
    return np.searchsorted(starts, index, "right") > np.searchsorted(
        starts, index - min_seeds, "right"
    )


def _find_dense_seeds(batch: pa.RecordBatch, rules: PassageConfig) -> dict:
    """Return the fingerprints (``marks``) of each document's repeated seeds that are dense enough to lie in a passage.

    The uncovered ones are query seeds, and a match may begin at their ``positions``. The rest only count towards the
    density, and are distinguished by flipping the lowest bit of their fingerprints.
    """
    length = rules.seed_words
    seeds = batch["seeds"].flatten().to_numpy()
    max_distance = 2 * rules.min_words
    row = np.repeat(np.arange(len(batch)), get_lengths(batch["seeds"]))
    seeds = seeds[np.argsort((row << 32) + (seeds >> 32))]
    position = (seeds >> 32).astype(np.int32)
    fingerprints = seeds.astype(np.int32)
    global_pos = (row << 32) + position

    # An edit destroys at most ``length`` seeds, so a passage has several. This excludes isolated common phrases.
    index = np.arange(len(global_pos))
    min_seeds = rules.fewest_seeds
    cluster_starts = np.flatnonzero(
        np.searchsorted(global_pos, global_pos + max_distance) - index >= min_seeds
    )
    is_query = np.searchsorted(cluster_starts, index, "right") > np.searchsorted(
        cluster_starts, index - min_seeds, "right"
    )

    span_rows = np.repeat(np.arange(len(batch)), get_lengths(batch["starts"])) << 32
    starts, ends = (
        np.sort(span_rows + batch[name].flatten().to_numpy())
        for name in ("starts", "ends")
    )
    word_pos = global_pos + np.arange(length)[:, None]
    is_query &= (
        np.searchsorted(starts, word_pos, "right")
        == np.searchsorted(ends, word_pos, "right")
    ).any(axis=0)

    # Restart a run of consecutive seeds before it extends beyond the context of its first seed.
    is_run_start = ~(
        np.roll(is_query, 1) & (global_pos == np.roll(global_pos, 1) + 1)
    ) | (position % rules.min_words == 0)

    # A longer passage needs more than the minimum number of seeds, which excludes most chance clusters of phrases.
    is_dense = _dense_region_mask(global_pos, min_seeds, rules)
    is_query &= is_dense
    is_dense &= np.bincount(row[is_query], minlength=len(batch))[row] > 0
    states = np.where(is_run_start, OPENS, FOLLOWS).astype(np.int8)
    bounds, dense_bounds = (
        np.searchsorted(row[mask], np.arange(len(batch) + 1))
        for mask in (is_query, is_dense)
    )
    columns = {
        "positions": to_binary_array(position[is_query], bounds),
        "states": to_binary_array(states[is_query], bounds),
    }
    return columns | {
        "marks": to_list_array((fingerprints ^ ~is_query)[is_dense], dense_bounds)
    }


@keeps_only_its_result
def _find_candidate_seeds(
    texts: DataFrame, spans: DataFrame, rules: PassageConfig, n_buckets: int
) -> DataFrame:
    """Return each document's positions not covered by ``spans`` where a match with an earlier document may begin."""
    numbered, _ = materialize(
        spans.orderBy(*_DOCUMENT).withColumn("number", F.monotonically_increasing_id())
    )
    pack_batch = partial(_pack_seeds, rules=rules, n_buckets=n_buckets)
    numbered = numbered.hint("shuffle_hash")
    duplicates = find_repeated_occurrences(
        map_slices(lookup(texts, numbered, _DOCUMENT), pack_batch, PACKED_SCHEMA)
    )
    seeds = F.expr(
        "collect_list(shiftleft(bigint(position), 32) | (mark & 4294967295)) seeds"
    )
    doc_seeds = duplicates.groupBy("number").agg(seeds).join(numbered, "number")
    schema = (
        "doc_id long, digest int, positions binary, states binary, marks array<int>"
    )
    return map_slices(
        doc_seeds, partial(_find_dense_seeds, rules=rules), schema, "seeds", 1 << 18
    ).filter("size(marks) > 0")


def _sketch_batch(
    batch: pa.RecordBatch, rules: PassageConfig, passes: Callable
) -> dict:
    """Return each text's ``sketch``, its ``seeds`` that any document queries, and those that may lie in a passage.

    Sketches filter out almost nothing when a seed is a single repeated word. Such ``runs`` are listed separately from
    the other ``occurrences``, and consecutive source-only ones are run-length encoded with a ``repeats`` count.
    """
    words = Words(batch["text"])
    length = rules.seed_words
    hashes = words.hashes()
    seeds = _hash_ngrams(hashes, length)
    is_queried = passes(seeds)
    hits = np.flatnonzero(words.has_room(length) & (is_queried | passes(seeds ^ 1)))
    is_dense = _dense_region_mask(
        (words.text_numbers[hits] << 32) + hits, rules.fewest_seeds, rules
    )
    queried = hits[is_queried[hits]]
    selected = hits[is_queried[hits] & is_dense]

    states = np.full(len(seeds), SERVES, np.int8)
    query_indices = np.repeat(words.offsets[:-1], get_lengths(batch["states"]))
    query_indices += get_bytes_and_offsets(batch["positions"].fill_null(b""))[0].view(
        np.int32
    )
    states[query_indices] = get_bytes_and_offsets(batch["states"].fill_null(b""))[0]
    records = np.zeros(len(selected), OCCURRENCE_DTYPE)
    records["seed"], records["state"] = seeds[selected].view(np.int64), states[selected]
    records["position"] = selected - words.offsets[words.text_numbers[selected]]
    records["before"] = np.where(
        records["position"] > 0, hashes[selected - 1].astype(np.int32), 0
    )

    in_run = (hashes[selected + np.arange(1, length)[:, None]] == hashes[selected]).all(
        axis=0
    ) & (length > 1)
    runs = records[in_run]
    run_indices = selected[in_run]
    same_as_previous = np.all(
        [runs[name] == np.roll(runs[name], 1) for name in ("seed", "before", "state")],
        axis=0,
    )
    is_continuation = (
        same_as_previous
        & (run_indices == np.roll(run_indices, 1) + 1)
        & (runs["state"] == SERVES)
    )
    run_starts = np.flatnonzero(
        ~is_continuation | (runs["position"] % _EXCERPT_WORDS == 0)
    )
    fields = {name: runs[name][run_starts] for name in ("seed", "position", "before")}
    fields["opens"] = pa.array(
        runs["state"][run_starts] == OPENS, mask=runs["state"][run_starts] == SERVES
    )
    fields["repeats"] = np.diff(run_starts, append=len(runs)).astype(np.int32)
    return {
        "sketch": to_binary_array(hashes.astype(np.uint8).clip(1), words.offsets),
        "seeds": to_list_array(
            seeds[queried].view(np.int64), np.searchsorted(queried, words.offsets)
        ),
        "occurrences": to_binary_array(
            records[~in_run], np.searchsorted(selected[~in_run], words.offsets)
        ),
        "runs": to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.searchsorted(run_indices[run_starts], words.offsets),
        ),
    }


@keeps_only_its_result
def _sketch_texts(
    texts: DataFrame, spans: DataFrame, rules: PassageConfig, n_buckets: int
) -> DataFrame:
    candidates = _find_candidate_seeds(texts, spans, rules, n_buckets)
    fingerprints = candidates.select(F.explode("marks").alias("mark"))
    sketch = partial(
        _sketch_batch,
        rules=rules,
        passes=build_membership_filter(fingerprints, fingerprints.count()),
    )
    runs_type = (
        "array<struct<seed long, position int, before int, opens boolean, repeats int>>"
    )
    schema = f"doc_id long, digest int, sketch binary, seeds array<long>, occurrences binary, runs {runs_type}"
    return map_slices(
        lookup(texts, candidates.drop("marks").hint("shuffle_hash"), _DOCUMENT),
        sketch,
        schema,
    )


@keeps_only_its_result
def _find_candidate_positions(
    sketched: DataFrame, sizes: dict, rules: PassageConfig
) -> DataFrame:
    """Return each document's query seeds, where a match with a new source can begin, and its sources for later ones."""
    counts = (
        sketched.select(F.explode("seeds").alias("seed"))
        .groupBy("seed")
        .agg(F.count("*").alias("n_all"))
    )
    frequent, _ = materialize(counts.filter(F.col("n_all") > _GROUP_CONTEXTS))
    limits = PassageLimits(rules.min_words, rules.min_identity, rules.reach)
    doc_key = F.struct(*_DOCUMENT)
    candidates = find_candidate_occurrences(
        sketched, frequent, sizes, limits
    ).withColumn("repeats", F.lit(1))
    seeds, _ = materialize(
        candidates.unionByName(sketched.select(*_DOCUMENT, F.inline("runs")))
    )

    # Inside a run of consecutive seeds, a seed can have a new source only if its preceding word varies.
    prefix_stats = seeds.groupBy("seed", "before").agg(
        F.min(doc_key).alias("first"), F.sum("repeats").alias("n")
    )
    totals = F.sum("n").alias("n_sources"), (F.sum("n") - F.max("n")).alias("n_unusual")
    top_prefix = F.max(F.struct("n", "before"))["before"].alias("usual")
    seed_stats = (
        prefix_stats.groupBy("seed")
        .agg(F.min("first").alias("first"), top_prefix, *totals)
        .filter("n_sources > 1")
    )
    query_seeds = lookup(
        seeds.filter("opens is not null"),
        seed_stats.hint("shuffle_hash"),
        ["seed"],
        "inner",
    )
    is_query = (doc_key > F.col("first")) & F.expr(
        "opens is not null and (opens or n_unusual > 0)"
    )

    # A seed that continues a run after its most common preceding word only needs the sources preceded by a different
    # word. All other query seeds need every source.
    is_continuation = F.expr("not opens and before = usual")
    query_aggs = {
        "last_open": F.max(F.when(~is_continuation, doc_key)),
        "last_following": F.max(F.when(is_continuation, doc_key)),
        "n_open": F.count_if(~is_continuation),
        "n_following": F.count_if(is_continuation),
    }
    query_stats = (
        query_seeds.filter(is_query)
        .groupBy(*seed_stats.columns)
        .agg(*alias_columns(query_aggs))
    )
    query_stats, _ = materialize(
        lookup(query_stats, frequent, ["seed"]).fillna(1, "n_all")
    )

    def count_groups(count_col: str) -> Column:
        return F.ceil(F.col(count_col) / _GROUP_CONTEXTS).cast("int")

    def build_role(
        condition: Column,
        is_following: bool,
        is_source: bool,
        count_col: str,
        other_count_col: str,
    ) -> Column:
        """Build the struct that assigns an occurrence to one of ``n_mine`` groups, or null unless ``condition`` holds.

        Each shard (``lot``) of sources falls entirely within one group and produces its own matches.
        """
        fields = {
            "topic": F.xxhash64("seed", F.lit(is_following)),
            "is_source": F.lit(is_source),
            "opens": F.lit(False) if is_source else F.col("opens"),
            "n_lots": count_groups("n_all" if is_source else count_col),
            "n_mine": count_groups(count_col),
            "n_theirs": count_groups(other_count_col),
        }
        return F.when(
            condition, F.struct("position", "repeats", *alias_columns(fields))
        )

    roles = F.array(
        build_role(is_query & ~is_continuation, False, False, "n_open", "n_sources"),
        build_role(doc_key < F.col("last_open"), False, True, "n_sources", "n_open"),
        build_role(is_query & is_continuation, True, False, "n_following", "n_unusual"),
        build_role(
            (doc_key < F.col("last_following")) & F.expr("before != usual"),
            True,
            True,
            "n_unusual",
            "n_following",
        ),
    )
    occurrences = lookup(seeds, query_stats.hint("shuffle_hash"), ["seed"], "inner")
    places = occurrences.select(*_DOCUMENT, F.explode(roles).alias("place")).filter(
        "place is not null"
    )
    return places.groupBy(*_DOCUMENT).agg(F.collect_list("place").alias("places"))


def _extract_excerpts(batch: pa.RecordBatch, reach: int) -> dict:
    """Extract the word hashes within ``reach`` of each cluster of ``places``. ``begin`` is its first position."""
    words = Words(batch["text"])
    places = batch["places"].flatten()
    row = np.repeat(np.arange(len(batch)), get_lengths(batch["places"]))
    padded = np.zeros(len(words.starts) + reach * (len(batch) + 1), np.uint32)
    padded[np.arange(len(words.starts)) + reach * (words.text_numbers + 1)] = (
        words.hashes().astype(np.uint32).clip(1)
    )
    places = places.take(np.lexsort((places.field("position").to_numpy(), row)))
    position = places.field("position").to_numpy()
    context_starts = words.offsets[row] + position + reach * row
    block = (row << 32) + position // _EXCERPT_WORDS
    cluster_starts = np.flatnonzero(
        np.append(True, (np.diff(block) > 0) | (np.diff(context_starts) > 2 * reach))
    )
    bounds = np.append(cluster_starts, len(row))
    last_context_starts = context_starts + places.field("repeats").to_numpy() - 1
    sizes = (
        last_context_starts[bounds[1:] - 1] - context_starts[cluster_starts] + 2 * reach
    )
    excerpts = to_binary_array(
        padded[ranges(context_starts[cluster_starts], sizes)], lengths_to_offsets(sizes)
    )
    columns = {
        "begin": position[cluster_starts],
        "places": to_list_array(places, bounds),
        "words": excerpts,
    }
    return {name: batch[name].take(row[cluster_starts]) for name in _DOCUMENT} | columns


@keeps_only_its_result
def _build_candidate_excerpts(
    texts: DataFrame, places: DataFrame, reach: int
) -> DataFrame:
    schema = f"doc_id long, digest int, begin int, words binary, places {dict(places.dtypes)['places']}"
    return map_slices(
        _join_texts(texts, places),
        partial(_extract_excerpts, reach=reach),
        schema,
        size=1 << 20,
    )


def _build_comparison_groups(
    excerpts: DataFrame, reach: int, turn: int, n_turns: int
) -> DataFrame:
    """Return one context row per occurrence and comparison group (``meeting``) in round ``turn``.

    Each occurrence belongs to one group on its own side (query or source) and is replicated to every opposite group.
    """
    places = excerpts.select(*_DOCUMENT, "begin", "words", F.inline("places"))
    places = places.withColumn(
        "position", F.explode(F.expr("sequence(position, position + repeats - 1)"))
    )
    places = places.withColumn(
        "lot", F.pmod(F.xxhash64(*_DOCUMENT, "position"), "n_lots").cast("int")
    )
    places = places.withColumn("mine", F.col("lot") % F.col("n_mine"))

    # The round is derived from the sum of both group ids, so both sides of a comparison land in the same round.
    scheduled = places.withColumn(
        "first", F.expr(f"pmod(topic % {n_turns} - mine + {turn}, {n_turns})")
    )
    other_group = F.explode(F.expr(f"sequence(first, n_theirs - 1, {n_turns})")).alias(
        "theirs"
    )
    replicated = scheduled.filter("first < n_theirs").select("*", other_group)
    return replicated.selectExpr(
        "xxhash64(topic, if(is_source, mine, theirs), if(is_source, theirs, mine)) meeting",
        *_DOCUMENT,
        "is_source",
        "position",
        "opens",
        "lot",
        f"substring(words, 4 * (position - begin) + 1, {8 * reach}) context",
    )


def _match_contexts(members: pa.RecordBatch, rules: PassageConfig) -> pa.RecordBatch:
    """Match each comparison group's query seeds against every shard (``lot``) of its sources.

    Each group must be sorted by document, with query seeds first within a document.
    """
    words = (
        get_bytes_and_offsets(members["context"])[0]
        .view(np.uint32)
        .reshape(len(members), -1)
    )
    group_keys, is_source, is_run_start, shards = (
        np.asarray(members[name]) for name in ("meeting", "is_source", "opens", "lot")
    )
    groups = lengths_to_offsets(np.diff(group_keys) != 0)
    keep = ~is_source
    reversed_sources = np.flatnonzero(is_source)[::-1]
    keep[
        list(
            {
                (groups[row], shards[row], words[row].tobytes()): row
                for row in reversed_sources
            }.values()
        )
    ] = True
    keep = np.flatnonzero(keep)
    limits = (rules.min_words, rules.min_identity)
    words, matches = words[keep], [np.zeros((2, 0), np.int64)]
    matcher = ContextMatcher(words, *limits)
    for pairs in find_candidate_pairs(
        words, groups[keep], is_source[keep], is_run_start[keep], *limits
    ):
        matches += matcher.matches(pairs, shards[keep[pairs[1]]])
    query_rows, source_rows = keep[np.hstack(matches)]
    column_specs = product(
        (("", query_rows), ("source_", source_rows)), (*_DOCUMENT, "position")
    )
    return pa.record_batch(
        {
            prefix + name: members[name].take(indices)
            for (prefix, indices), name in column_specs
        }
    )


@keeps_only_its_result
def _compare(members: DataFrame, n_tasks: int, rules: PassageConfig) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _match_contexts(batch, rules)
            for batch in rebatch_by_key(batches, "meeting", _GROUP_CONTEXTS)
        )

    sort_cols = "meeting", *_DOCUMENT, "is_source", "position"
    return (
        members.repartition(n_tasks, "meeting")
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(match_partition, _MATCH_SCHEMA)
    )


@keeps_only_its_result
def _match_to_any_occurrence(
    texts: DataFrame, spans: DataFrame, rules: PassageConfig, n_buckets: int
) -> DataFrame:
    """Match seeds not covered by each document's ``spans`` to earlier occurrences with which they share a passage.

    The comparisons run in rounds, each of which frees its disk space before the next begins.
    """
    sketched = _sketch_texts(texts, spans, rules, n_buckets)
    totals = (
        f"coalesce(sum(octet_length({name})), 0) {name}"
        for name in ("sketch", "occurrences")
    )
    sizes = sketched.selectExpr(*totals).first().asDict()
    excerpts = _build_candidate_excerpts(
        texts, _find_candidate_positions(sketched, sizes, rules), rules.reach
    )
    n_contexts = F.expr("aggregate(places.n_theirs, 0L, (total, n) -> total + n)")
    excerpt_bytes, n_contexts = (
        size or 0
        for size in excerpts.agg(
            F.sum(F.octet_length("words")), F.sum(n_contexts)
        ).first()
    )
    n_bytes = 8 * rules.reach * n_contexts
    cores = texts.sparkSession.sparkContext.defaultParallelism
    shuffle_budget = max(
        _SHUFFLED_EXCERPTS * excerpt_bytes,
        SHUFFLED_WORD_BYTES * sizes["sketch"],
        _SHUFFLE_FLOOR_BYTES,
    )
    n_turns = n_bytes // shuffle_budget + 1
    n_tasks = cores * (n_bytes // (n_turns * cores * _TASK_CONTEXT_BYTES) + 1)
    rounds = (
        _build_comparison_groups(excerpts, rules.reach, turn, n_turns)
        for turn in range(n_turns)
    )
    return reduce(
        DataFrame.unionByName, [_compare(members, n_tasks, rules) for members in rounds]
    )


def _find_remaining_fuzzy_passages(
    texts: DataFrame, spans: DataFrame, rules: PassageConfig, n_buckets: int
) -> DataFrame:
    dense_rules = replace(rules, seed_words=rules.intact_words, window=1)
    return _align_matches(
        texts,
        _match_to_any_occurrence(texts, spans, dense_rules, n_buckets),
        dense_rules,
        thorough=True,
    )


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages that are contained in another passage from the same source."""
    sort_cols = "start", F.desc("end"), "edits", "source_start", "source_end"
    preceding = (
        Window.partitionBy(*_DOCUMENT, *_SOURCE)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_end = passages.withColumn("reached", F.max("end").over(preceding))
    return with_max_end.filter("reached is null or reached < end").drop("reached")


def _text_digest32() -> Column:
    return F.shiftright(text_digest(), 32).cast("int").alias("digest")


@keeps_only_its_result
def _find_all_passages(docs: DataFrame, rules: PassageConfig) -> DataFrame:
    texts = use_every_core(
        distinct_rows(select_texts(docs, _text_digest32()), "doc_id")
    )
    doc_sizes = texts.select(*_DOCUMENT, F.octet_length("text").alias("bytes"))
    doc_sizes, totals = materialize_measured(doc_sizes, bytes=F.sum("bytes"))
    n_buckets, n_sparse_buckets = (
        (totals["bytes"] or 0) // size + 1
        for size in (_BUCKET_BYTES, _SPARSE_BUCKET_BYTES)
    )
    matches = _match_to_first_occurrence(
        texts, partial(_winnow, rules=rules), n_sparse_buckets
    )
    aligned = _align_matches(texts, matches, rules)
    passages = aligned.unionByName(
        _find_remaining_exact_passages(texts, matches, aligned, rules, n_buckets)
    )
    spans = lookup(doc_sizes.drop("bytes"), _collect_spans(passages), _DOCUMENT)
    return _drop_nested_passages(
        passages.unionByName(
            _find_remaining_fuzzy_passages(texts, spans, rules, n_buckets)
        )
    )


def find_passages(docs: DataFrame, rules: PassageConfig = PassageConfig()) -> DataFrame:
    """Return one row for each passage that duplicates part of an earlier document, its source.

    Words ``[start, end)`` of ``doc_id``, counted from 0, match words ``[source_start, source_end)`` of
    ``source_doc_id`` with at least the reported ``identity``. Passages from different sources may overlap.

    Every exact duplicate of the minimum length is covered, even if its earlier copy is itself fully covered. An edited
    passage begins and ends with matching words, and is found through any unedited span of ``intact_words`` that no
    other passage covers. Duplicates within one document are ignored, and null, empty and short texts have no passages.
    """
    mean_length = (
        F.col("end") - F.col("start") + F.col("source_end") - F.col("source_start")
    ) / 2
    identity = (1 - F.col("edits") / mean_length).alias("identity")
    return _find_all_passages(docs, rules).select(
        "doc_id", "source_doc_id", *Alignment._fields[:4], identity
    )


@F.arrow_udf(StringType())
def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Remove the words in each text's spans, along with the whitespace after them.

    The result is null if the text is null, has no spans, or has no words left.
    """
    results = [None] * len(texts)
    for row in np.flatnonzero(get_lengths(starts)):
        text = texts[row : row + 1]
        words = Words(texts[row : row + 1])
        keep_words = ~_build_span_mask(
            words, starts[row : row + 1], ends[row : row + 1]
        )
        if keep_words.any():
            keep_bytes = np.repeat(
                np.append(True, keep_words),
                np.diff(words.starts, prepend=0, append=len(words.data)),
            )
            results[row] = get_bytes_and_offsets(text)[0][keep_bytes].tobytes()
    return pa.array(results, pa.binary()).view(pa.string())


def remove_passages(
    docs: DataFrame,
    rules: PassageConfig = PassageConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Remove the passages found by ``find_passages`` from ``text``, so that only first occurrences remain.

    Rows that lose all their words are dropped. All other rows are kept, including duplicate rows, and rows without
    passages are unchanged. If ``docs`` has ``length_column``, it is set to the character count of each shortened text.
    """
    rows = wrap_in_struct(
        docs, doc_id=F.col("doc_id").cast("long"), digest=_text_digest32()
    )
    with_spans = lookup(
        rows,
        _collect_spans(_find_all_passages(docs, rules)).hint("shuffle_hash"),
        _DOCUMENT,
    )
    has_no_spans = F.isnull("starts")
    # The explode blocks predicate pushdown, which would otherwise evaluate the UDF twice.
    remaining_text = F.explode(
        F.array(
            _remove_spans(F.when(~has_no_spans, F.col("row.text")), "starts", "ends")
        )
    )
    deduplicated = with_spans.withColumn("rest", remaining_text).filter(
        has_no_spans | F.isnotnull("rest")
    )
    row = F.col("row").withField("text", F.coalesce("rest", "row.text"))
    if length_column in docs.columns:
        row = row.withField(
            length_column, F.coalesce(F.length("rest"), F.col("row")[length_column])
        )
    return deduplicated.select(row.alias("row")).select("row.*")
