"""Near-duplicate detection with SimHash (Charikar, 2002), using Gray-order indexes for exact Hamming distance search.

Fingerprints are deduplicated first, so exact copies add no search cost. They are assigned to groups of bounded size so
that any two within the distance share a group. Each group is searched with a ``GrayIndex``, and a spanning forest of
the matches is passed to a distributed connected components computation.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slatewise.llm.arrays import get_lengths
from slatewise.llm.documents import (
    wrap_in_struct,
    map_slices,
    text_digest,
    select_texts,
)
from slatewise.llm.gray_index import GrayIndex, gray_rank
from slatewise.llm.scratch import keeps_only_its_result
from slatewise.operators.frames import union_all
from slatewise.operators.keyed import broadcast_if_few, lookup
from slatewise.operators.segmentation.components import (
    connected_components,
    map_nodes_to_components,
)
from slatewise.workspace import materialize, use_every_core

_SHINGLES_PER_CHUNK = 1 << 15
_MAX_CODES_PER_INDEX = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text``: a bit is set if it is set in the XXH64 of more than half the shingles.

    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _split_bits(bits: Column, n_bands: int) -> Column:
    """Distribute the set ``bits`` round-robin over an array of ``n_bands`` masks."""
    set_bits = F.filter(
        F.expr("transform(sequence(0, 63), i -> shiftleft(1L, i))"),
        lambda b: b.bitwiseAND(bits) != 0,
    )

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), build_mask)


def _build_candidate_groups(
    codes: DataFrame, max_distance: int, group_rows: int
) -> DataFrame:
    """Group distinct ``codes`` into arrays of at most ``group_rows``, so any two within the distance share an array.

    Two such codes agree on at least one of ``max_distance + 1`` bands of bits, so each code joins one group per band.
    Oversized groups are split recursively in the same way, using the bits on which their codes still differ.
    """
    n_bands, completed = max_distance + 1, []
    initial_masks = (
        codes.sparkSession.range(1).select(_split_bits(F.lit(-1), n_bands)).first()[0]
    )
    pending = codes.select(
        "code",
        F.lit(0).alias("group"),
        F.lit(initial_masks).cast("array<long>").alias("masks"),
    )
    varying_bits = F.bit_and("code").bitwiseXOR(F.bit_or("code")).alias("varying")
    while True:
        subgroup = F.xxhash64(
            "group", "mask", F.col("code").bitwiseAND(F.col("mask"))
        ).alias("group")
        assigned = pending.withColumn("mask", F.explode("masks")).select(
            "code", subgroup
        )
        sizes = assigned.groupBy("group").agg(F.count("*").alias("size"), varying_bits)
        # A group larger than 2 ** max_distance has at least one varying bit per band, so splitting always terminates.
        oversized = sizes.filter(F.col("size") > max(group_rows, 1 << max_distance))
        oversized, n_oversized = materialize(
            oversized.select(
                "group", _split_bits(F.col("varying"), n_bands).alias("masks")
            )
        )
        if not n_oversized:
            groups = (
                union_all([*completed, assigned])
                .groupBy("group")
                .agg(F.collect_list("code").alias("codes"))
            )
            return groups.filter(F.size("codes") > 1).select("codes")
        with_masks, _ = materialize(
            lookup(assigned, broadcast_if_few(oversized, n_oversized), ["group"])
        )
        completed.append(with_masks.filter(F.isnull("masks")).drop("masks"))
        pending = with_masks.filter(F.isnotnull("masks"))


def _find_spanning_edges(batch: pa.RecordBatch, max_distance: int) -> dict:
    sizes = get_lengths(batch["codes"])
    codes = batch["codes"].flatten().to_numpy().view(np.uint64)
    group_ends = np.repeat(np.cumsum(sizes), sizes)
    codes = codes[np.lexsort((gray_rank(codes), group_ends))]
    roots = codes[GrayIndex(codes, group_ends).connect(max_distance)]
    return {
        "a": codes[codes != roots].view(np.int64),
        "b": roots[codes != roots].view(np.int64),
    }


@keeps_only_its_result
def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, group_rows: int
) -> DataFrame:
    """Return each row's key (``identity``), fingerprint (``code``) and the smallest key in its component (``first``)."""
    if shingle_words < 1 or not 0 <= max_distance <= 16:
        raise ValueError(
            "Shingles need at least one word, and the distance must be from 0 to 16 bits"
        )

    def compute_fingerprints(batch: pa.RecordBatch) -> dict:
        return {
            "code": [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
        }

    texts = use_every_core(select_texts(docs, text_digest()))
    fingerprints, _ = materialize(
        map_slices(texts, compute_fingerprints, "doc_id long, digest long, code long")
    )
    groups = _build_candidate_groups(
        fingerprints.select("code").distinct(), max_distance, group_rows
    )
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    components = connected_components(
        map_slices(groups, find_edges, "a long, b long", "codes", _MAX_CODES_PER_INDEX)
    )

    members = fingerprints.select(
        _row_key(F.col("digest")).alias("identity"),
        "code",
        F.col("code").alias("component"),
    )
    members, _ = materialize(map_nodes_to_components(members, "component", components))
    return lookup(
        members,
        members.groupBy("component").agg(F.min("identity").alias("first")),
        ["component"],
    )


def _row_key(digest: Column) -> Column:
    """Build a sort key that orders rows by id, nulls last, and breaks ties by text hash."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(
        F.isnull("doc_id").alias("has_no_id"), doc_id, digest.alias("digest")
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    group_rows: int = 8_192,
) -> DataFrame:
    """Return ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. ``component_id`` is the smallest
    id in the connected component, or null if all its ids are null. Only ASCII letters are lower-cased. A text that is
    null or has no words gets fingerprint zero and is linked like any other. ``group_rows`` does not affect the result.
    """
    return _assign_components(docs, shingle_words, max_distance, group_rows).select(
        "identity.doc_id",
        F.format_string("%016x", "code").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    group_rows: int = 8_192,
) -> DataFrame:
    """Keep exactly one unmodified row, with the smallest id, from each of the ``near_duplicate_components``."""
    canonical_keys = _assign_components(
        docs, shingle_words, max_distance, group_rows
    ).select(F.col("first").alias("identity"))
    keyed_rows = wrap_in_struct(
        docs,
        identity=_row_key(text_digest()),
        others=F.to_json(F.struct("*").dropFields("text")),
    )
    deduplicated = keyed_rows.groupBy("identity").agg(
        F.min_by("row", "others").alias("row")
    )
    return deduplicated.join(canonical_keys.distinct(), "identity", "semi").select(
        "row.*"
    )
