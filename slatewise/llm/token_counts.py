"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document stores a segment tree alongside its text. A leaf covers a short run of whole pre-tokens, and each node
holds the character and token counts of its subtree. An edit locates the affected leaves by descending the character
counts; only those leaves are re-encoded, and only their ancestors' counts are updated.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm.arrays import get_lengths, to_list_array, lengths_to_offsets
from slatewise.llm.documents import map_slices, select_texts
from slatewise.llm.tokenizing import Encoder, SharedEncoder
from slatewise.operators.keyed import lookup
from slatewise.workspace import use_every_core

_TREE_SCHEMA = "doc_id long, text string, n_tokens long, tree array<int>"


class CountTree:
    """Segment tree of character and token counts in ``sums``. The root is node 1; n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "CountTree":
        width = 1 << max(0, len(leaves) - 1).bit_length()
        sums = np.zeros((2 * width, 2), np.int32)
        sums[width : width + len(leaves)] = leaves
        while width := width // 2:
            sums[width : 2 * width] = (
                sums[2 * width : 4 * width : 2] + sums[2 * width + 1 : 4 * width : 2]
            )
        return cls(sums)

    def find(self, position: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf containing ``position``, which is clamped to the text."""
        char_counts = self.sums[:, 0]
        width = len(self.sums) // 2
        position = min(max(position, 0), char_counts[1] - 1)
        node = 1
        start = 0
        while node < width:
            node *= 2
            if position >= start + char_counts[node]:
                node, start = node + 1, start + int(char_counts[node])
        return node - width, start, start + int(char_counts[node])

    def replace(self, first_leaf: int, count: int, leaves: np.ndarray) -> None:
        """Replace ``count`` leaves with ``leaves``. The tree is rebuilt only if the number of leaves grows."""
        width = len(self.sums) // 2
        if len(leaves) > count:
            tail = self.sums[width + first_leaf + count :]
            self.sums = self.over(
                np.vstack(
                    [
                        self.sums[width : width + first_leaf],
                        leaves,
                        tail[tail[:, 0] > 0],
                    ]
                )
            ).sums
            return
        for node, leaf in enumerate(leaves, width + first_leaf):
            self.sums[node >> np.arange(node.bit_length())] += leaf - self.sums[node]


@dataclass
class _DirtyRegion:
    """Consecutive leaves affected by edits. ``parts`` is the new text so far; ``rest`` is the remaining old span."""

    first_leaf: int
    last_leaf: int
    parts: list[str]
    rest: slice


def _apply_text_edits(
    text: str, tree: CountTree, edits: list[dict]
) -> tuple[str, list[_DirtyRegion]]:
    """Return the edited text and the regions to re-encode.

    A pre-token boundary depends on one character on either side, so a region includes the leaves of the characters
    just before and after each edit. This ensures that the region still starts and ends on pre-token boundaries.
    """
    regions, unchanged_parts, cursor = [], [], 0
    for edit in edits:
        start = min(max(edit["position"], cursor), len(text))
        cursor = min(max(edit["position"] + edit["deleted"], start), len(text))
        (first_leaf, left, _), (last_leaf, _, right) = tree.find(start - 1), tree.find(
            cursor
        )
        if not regions or first_leaf > regions[-1].last_leaf:
            unchanged_parts.append(text[regions[-1].rest.stop if regions else 0 : left])
            regions.append(_DirtyRegion(first_leaf, last_leaf, [], slice(left, right)))
        region = regions[-1]
        region.parts += [text[region.rest.start : start], edit["inserted"]]
        region.last_leaf, region.rest = last_leaf, slice(cursor, right)
    for region in regions:
        region.parts.append(text[region.rest])
    edited_parts = [
        part
        for prefix, region in zip(unchanged_parts, regions)
        for part in (prefix, *region.parts)
    ]
    return (
        "".join(edited_parts) + text[regions[-1].rest.stop if regions else 0 :],
        regions,
    )


def _compute_cumulative_sizes(encoder: Encoder, texts: pa.Array) -> list[np.ndarray]:
    """Return the cumulative character and token counts at every segment boundary of each text."""
    char_counts, token_counts, offsets = encoder.measure(texts)
    prefix_sums = np.column_stack(
        [lengths_to_offsets(char_counts), lengths_to_offsets(token_counts)]
    )
    return [prefix_sums[start : end + 1] for start, end in pairwise(offsets)]


def _build_leaves(
    prefix_sums: np.ndarray, leaf_segments: int, min_leaves: int = 1
) -> np.ndarray:
    """Split segments evenly across ``min_leaves`` leaves, or more if a leaf would exceed twice ``leaf_segments``."""
    n_segments = len(prefix_sums) - 1
    n_leaves = (
        min_leaves
        if n_segments <= 2 * leaf_segments * min_leaves
        else -(-n_segments // leaf_segments)
    )
    boundaries = prefix_sums[np.arange(n_leaves + 1) * n_segments // n_leaves]
    return boundaries[1:] - boundaries[:-1]


def _trees_to_columns(trees: list[CountTree]) -> dict:
    flat_sums = [tree.sums.ravel() for tree in trees]
    return {
        "n_tokens": np.array([tree.sums[1, 1] for tree in trees]),
        "tree": to_list_array(
            np.concatenate(flat_sums),
            lengths_to_offsets(np.fromiter(map(len, flat_sums), np.int64)),
        ),
    }


def build_count_trees(
    docs: DataFrame, tokenizer_file: str, leaf_segments: int = 32
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and ``tree`` for each row, to be stored and passed to ``apply_edits``.

    Null texts become empty strings with no tokens. Duplicate rows and null ids are kept.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file)

    def build_trees(batch: pa.RecordBatch) -> dict:
        sizes = _compute_cumulative_sizes(encoder.local(), batch["text"])
        return _trees_to_columns(
            [
                CountTree.over(_build_leaves(prefix_sums, leaf_segments))
                for prefix_sums in sizes
            ]
        )

    return map_slices(
        use_every_core(
            select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
        ),
        build_trees,
        _TREE_SCHEMA,
    )


def apply_edits(
    trees: DataFrame, edits: DataFrame, tokenizer_file: str, leaf_segments: int = 32
) -> DataFrame:
    """Apply ``edits`` to ``trees`` and add the ``tokens_before``, ``n_edits`` and ``reencoded_chars`` columns.

    An edit (``doc_id``, ``position``, ``deleted``, ``inserted``) replaces ``deleted`` characters starting at
    ``position``, a zero-based offset into the original text, with the text ``inserted``. Spans are clipped to the text,
    and a null deletes or inserts nothing. Where edits overlap, each character is deleted once, and insertions are
    ordered by position, deleted length and text. Identical edits are deduplicated. An edit applies to every row with
    its id, and is ignored if its id or position is null.
    """
    encoder = SharedEncoder(trees.sparkSession, tokenizer_file)

    def update_trees(batch: pa.RecordBatch) -> dict:
        sums = batch["tree"].flatten().to_numpy().reshape(-1, 2).copy()
        count_trees = [
            CountTree(sums[start:end])
            for start, end in pairwise(
                lengths_to_offsets(get_lengths(batch["tree"]) // 2)
            )
        ]
        texts, dirty_regions = batch["text"].to_pylist(), []
        for row, row_edits in enumerate(batch["edits"].to_pylist()):
            texts[row], regions = _apply_text_edits(
                texts[row], count_trees[row], row_edits or []
            )
            # Process right to left, so that adding leaves to a region does not shift the indices of pending regions.
            dirty_regions += [(row, region) for region in reversed(regions)]

        region_texts = pa.array(
            ["".join(region.parts) for _, region in dirty_regions], pa.string()
        )
        reencoded_chars = np.zeros(len(batch), np.int64)
        for (row, region), prefix_sums in zip(
            dirty_regions, _compute_cumulative_sizes(encoder.local(), region_texts)
        ):
            n_leaves = region.last_leaf - region.first_leaf + 1
            count_trees[row].replace(
                region.first_leaf,
                n_leaves,
                _build_leaves(prefix_sums, leaf_segments, n_leaves),
            )
            reencoded_chars[row] += prefix_sums[-1, 0] - prefix_sums[0, 0]
        metrics = {
            "tokens_before": batch["n_tokens"],
            "n_edits": get_lengths(batch["edits"]),
        }
        return (
            _trees_to_columns(count_trees)
            | metrics
            | {"text": texts, "reencoded_chars": reencoded_chars}
        )

    edit_struct = F.struct(
        F.col("position").cast("long").alias("position"),
        F.coalesce(F.col("deleted").cast("long"), F.lit(0)).alias("deleted"),
        F.make_valid_utf8(F.coalesce("inserted", F.lit(""))).alias("inserted"),
    )
    valid_edits = edits.filter(
        F.col("doc_id").isNotNull() & F.col("position").isNotNull()
    )
    edits_by_doc = valid_edits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(edit_struct)).alias("edits")
    )
    # Use a shuffle hash join to avoid sorting the document texts.
    joined = lookup(
        trees.select("doc_id", "text", "n_tokens", "tree"),
        edits_by_doc.hint("shuffle_hash"),
        ["doc_id"],
    )
    return map_slices(
        joined,
        update_trees,
        f"{_TREE_SCHEMA}, tokens_before long, n_edits long, reencoded_chars long",
    )
