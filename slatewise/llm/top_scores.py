"""Exact top-k search over integer vectors by distributed histogram selection.

Each pass scores all queries against all vectors, but tasks emit only histogram counts. The merged histogram identifies
the bin containing each query's k-th score, and the next pass subdivides that bin until it covers a single value. A
final pass emits the scores at or above that threshold.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.llm.vectors import (
    vector_partition_id,
    filter_finite_vectors,
    map_shard_block_pairs,
    to_padded_matrix,
    rank_top_k,
    shard_count,
)
from slatewise.workspace import materialize_measured

# Scores are clamped to this magnitude so that the difference between any two fits in a long.
MAX_SCORE = (1 << 62) - 1

# Maximum number of scores a task holds in memory at once.
_SCORES_PER_TILE = 1 << 21


def _embedding_norm() -> Column:
    return F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _iter_score_tiles(shard: pa.Table, block: pa.Table):
    """Yield the search state, exact scores and a mask excluding self-matches for each tile of queries."""
    vectors = to_padded_matrix(shard["embedding"], np.int64)
    float_vectors = vectors.astype(float)
    ids = shard["vec_id"].to_numpy()
    max_abs = np.abs(float_vectors).max()
    tile_rows = max(1, _SCORES_PER_TILE // len(shard))
    for start in range(0, len(block), tile_rows):
        tile = block.slice(start, tile_rows)
        queries = to_padded_matrix(tile["embedding"], np.int64, vectors.shape[1])[
            :, : vectors.shape[1]
        ]
        # Doubles are much faster, and exact as long as no partial sum needs more than 53 bits.
        if np.abs(queries.astype(float)).sum(axis=1).max() * max_abs < 2**52:
            scores = (queries @ float_vectors.T).astype(np.int64)
        else:
            scores = (
                (queries.astype(object) @ vectors.T.astype(object))
                .clip(-MAX_SCORE, MAX_SCORE)
                .astype(np.int64)
            )
        state = {
            name: tile[name].to_numpy()[:, None]
            for name in ("vec_id", "low", "high", "wanted")
        }
        yield state, scores, state["vec_id"] != ids


def _compute_histograms(shard: pa.Table, block: pa.Table, bins: int) -> dict:
    """Count each query's scores between ``low`` and ``high`` in equal-width bins, numbered from highest to lowest.

    Once this shard's cumulative count reaches ``wanted``, lower bins cannot contain the k-th score and are pruned.
    """
    results = []
    for state, scores, is_candidate in _iter_score_tiles(shard, block):
        in_range = is_candidate & (scores >= state["low"]) & (scores <= state["high"])
        score_bins = (state["high"] - scores) // (
            (state["high"] - state["low"]) // bins + 1
        )
        flat_indices = (score_bins + bins * np.arange(len(scores))[:, None])[in_range]
        counts = np.bincount(flat_indices, minlength=bins * len(scores)).reshape(
            -1, bins
        )
        row, bin_index = np.nonzero(
            (counts > 0) & (counts.cumsum(axis=1) - counts < state["wanted"])
        )
        results.append((state["vec_id"][row, 0], bin_index, counts[row, bin_index]))
    return dict(zip(("vec_id", "bin", "count"), map(np.concatenate, zip(*results))))


def _narrow_score_ranges(
    queries: DataFrame, histograms: DataFrame, bins: int
) -> DataFrame:
    """Narrow each range to the bin where the cumulative count reaches ``wanted``, or else the lowest non-empty bin."""
    bin_window = Window.partitionBy("vec_id").orderBy("bin")
    bin_counts = histograms.groupBy("vec_id", "bin").agg(F.sum("count").alias("count"))
    bin_counts = bin_counts.withColumn(
        "above", F.sum("count").over(bin_window) - F.col("count")
    )
    candidate_bins = bin_counts.join(
        queries.select("vec_id", "wanted"), "vec_id"
    ).filter("above < wanted")
    threshold_bins = candidate_bins.groupBy("vec_id").agg(
        F.max("bin").alias("bin"), F.max("above").alias("above")
    )
    queries_with_bin = queries.join(threshold_bins, "vec_id").withColumn(
        "width", F.expr(f"(high - low) div {bins} + 1")
    )
    return queries_with_bin.selectExpr(
        "vec_id",
        "embedding",
        "greatest(low, high - bin * width - (width - 1)) as low",
        "high - bin * width as high",
        "wanted - above as wanted",
    )


def _select_top_k(shard: pa.Table, block: pa.Table) -> dict:
    """Return the scores above the k-th score, plus up to ``wanted`` ties with the smallest ids."""
    shard, results = shard.sort_by("vec_id"), []
    for state, scores, is_candidate in _iter_score_tiles(shard, block):
        is_tied = is_candidate & (scores == state["low"])
        is_selected = is_candidate & (scores > state["low"]) | is_tied & (
            is_tied.cumsum(axis=1) <= state["wanted"]
        )
        row, column = np.nonzero(is_selected)
        results.append(
            (
                state["vec_id"][row, 0],
                shard["vec_id"].to_numpy()[column],
                scores[is_selected],
            )
        )
    return dict(
        zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
    )


def quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Apply ``filter_finite_vectors`` and quantize each component x to floor(scale * x), clamped to the long range."""
    quantized_embedding = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * scale)
    )
    return filter_finite_vectors(vectors).withColumn("embedding", quantized_embedding)


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = 1024,
    bins: int = 2048,
    shard_rows: int = 32_768,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches, or all if fewer.

    A score is the inner product of two vectors from ``quantize_vectors``, exact up to a magnitude of ``MAX_SCORE``.
    Ties are broken by the smaller id, and self-matches (same id as the query) are excluded. Rows with a null id, a null
    vector, or a null or non-finite component are dropped. Rows are deduplicated by id, and shorter or empty vectors are
    zero-padded.
    """
    if k < 1 or bins < 2:
        raise ValueError("k must be at least 1, and bins at least 2")
    vectors, vector_stats = materialize_measured(
        quantize_vectors(vectors, scale),
        rows=F.count("*"),
        longest=F.max(_embedding_norm()),
    )
    n_shards = shard_count(vector_stats["rows"], shard_rows)
    shards = vectors.withColumn("shard", vector_partition_id(n_shards))

    # No score exceeds the product of the two norms (Cauchy-Schwarz); the extra factor allows for rounding error.
    score_bound = F.least(
        F.ceil(_embedding_norm() * (vector_stats["longest"] or 0.0) * 1.000001),
        F.lit(MAX_SCORE),
    )
    ranges = quantize_vectors(queries, scale).withColumns(
        {"low": -score_bound, "high": score_bound, "wanted": F.lit(k).cast("long")}
    )
    is_unresolved = F.col("low") < F.col("high")
    while True:
        ranges, range_stats = materialize_measured(
            ranges, rows=F.count("*"), open=F.count(F.when(is_unresolved, 1))
        )
        if not range_stats["open"]:
            break
        unresolved_ranges = ranges.filter(is_unresolved)
        n_blocks = range_stats["open"] // block_rows + 1
        histogram_fn = partial(_compute_histograms, bins=bins)
        histograms = map_shard_block_pairs(
            shards,
            n_shards,
            unresolved_ranges,
            n_blocks,
            histogram_fn,
            "vec_id long, bin long, count long",
        )
        ranges = ranges.filter(~is_unresolved).unionByName(
            _narrow_score_ranges(unresolved_ranges, histograms, bins)
        )

    schema = "query_id long, vec_id long, score long"
    n_blocks = range_stats["rows"] // block_rows + 1
    return rank_top_k(
        map_shard_block_pairs(
            shards, n_shards, ranges, n_blocks, _select_top_k, schema
        ),
        k,
    )
