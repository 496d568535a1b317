"""Approximate maximum inner product search, using one vantage-point tree (Yianilos, 1993) per shard.

Each shard's vectors are scaled into the unit ball and lifted onto a sphere with an extra coordinate (Bachrach et al.,
2014). On the sphere, a larger inner product means a smaller Euclidean distance, so the triangle inequality applies.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm.vectors import (
    vector_partition_id,
    filter_finite_vectors,
    map_shard_block_pairs,
    to_padded_matrix,
    rank_top_k,
    shard_count,
)
from slatewise.workspace import materialize

# Exceeds the rounding error of a distance on the unit sphere, so that rounding never prunes a true neighbour.
_DISTANCE_TOLERANCE = 1e-6


def _lift_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors lifted onto the unit sphere, and the norm used to scale them."""
    norms = np.linalg.norm(vectors, axis=1)
    scale = norms.max() or 1.0
    return np.column_stack([vectors / scale, np.sqrt(1 - (norms / scale) ** 2)]), scale


def _chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """Return the slot ranges of a subtree's children. The layout is vantage point, near half, then far half."""
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


def build_vp_tree(shard: pa.Table, leaf_size: int) -> pa.Table:
    """Build a vantage-point tree, adding each row's ``slot`` and split ``radius`` (-1 for rows in a leaf)."""
    shard = shard.sort_by("vec_id")
    points = _lift_to_unit_sphere(to_padded_matrix(shard["embedding"], float))[0]
    rng = np.random.default_rng(0)
    order = np.arange(len(shard))
    radius = np.full(len(shard), -1.0)
    subtrees = [(0, len(shard))]
    while subtrees:
        start, end = subtrees.pop()
        if end - start > max(leaf_size, 2):
            members = order[start:end]
            vantage = rng.integers(len(members))
            distances = _chord_distance(points[members] @ points[members[vantage]])
            distances[vantage] = -1
            by_distance, (near, far) = np.argsort(
                distances, kind="stable"
            ), _child_ranges(start, end)
            order[start:end], radius[start] = (
                members[by_distance],
                distances[by_distance[far[0] - start]],
            )
            subtrees += [near, far]
    return (
        shard.take(order)
        .append_column("slot", [np.arange(len(shard))])
        .append_column("radius", [radius])
    )


class TreeSearch:
    """Searches one tree for a block of queries. ``ids`` and ``scores`` hold each query's current top ``k``."""

    def __init__(self, tree: pa.Table, queries: pa.Table, k: int, relaxation: float):
        tree = tree.sort_by("slot")
        self._queries = to_padded_matrix(queries["embedding"], float)
        self._vectors = to_padded_matrix(
            tree["embedding"], float, self._queries.shape[1]
        )
        self._queries = to_padded_matrix(
            queries["embedding"], float, self._vectors.shape[1]
        )
        self._vec_ids = tree["vec_id"].to_numpy()
        self._radius = tree["radius"].to_numpy()
        # Factor that converts an inner product to the cosine between the lifted query and the lifted vector.
        self._to_cosine = 1 / (
            np.linalg.norm(self._queries, axis=1)
            * _lift_to_unit_sphere(self._vectors)[1]
        )
        self._relaxation = relaxation
        self._home = np.full(len(queries), -1)
        self.query_ids = queries["vec_id"].to_numpy()
        self.n_compared = 0
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.full((len(queries), k), -np.inf)

    def run(self) -> "TreeSearch":
        """Search each query's own leaf first to get a tight pruning bound, then search the rest of the tree."""
        query_idx = np.arange(len(self.query_ids))
        self._go_home(0, len(self._vec_ids), query_idx)
        self._explore(0, len(self._vec_ids), query_idx, np.zeros(len(query_idx)))
        return self

    def _beyond_radius(self, slot: int, query_idx: np.ndarray) -> np.ndarray:
        return (
            _chord_distance(
                self._queries[query_idx]
                @ self._vectors[slot]
                * self._to_cosine[query_idx]
            )
            - self._radius[slot]
        )

    def _go_home(self, start: int, end: int, query_idx: np.ndarray) -> None:
        if self._radius[start] < 0:
            self._home[query_idx] = start
            self._compare(start, end, query_idx)
        elif len(query_idx):
            is_far = self._beyond_radius(start, query_idx) >= 0
            for child, in_child in zip(_child_ranges(start, end), (~is_far, is_far)):
                self._go_home(*child, query_idx[in_child])

    def _explore(
        self, start: int, end: int, query_idx: np.ndarray, lower_bound: np.ndarray
    ) -> None:
        """Search a subtree. ``lower_bound`` is each query's triangle-inequality bound on the distance to its points."""
        can_improve = (
            lower_bound * self._relaxation
            <= _chord_distance(self.scores[query_idx, -1] * self._to_cosine[query_idx])
            + _DISTANCE_TOLERANCE
        )
        query_idx = query_idx[can_improve]
        lower_bound = lower_bound[can_improve]
        if self._radius[start] < 0:
            self._compare(start, end, query_idx[self._home[query_idx] != start])
        elif len(query_idx):
            self._compare(start, start + 1, query_idx)
            margin = self._beyond_radius(start, query_idx)
            for child, child_bound in zip(_child_ranges(start, end), (margin, -margin)):
                self._explore(*child, query_idx, np.maximum(lower_bound, child_bound))

    def _compare(self, start: int, end: int, query_idx: np.ndarray) -> None:
        self.n_compared += len(query_idx) * (end - start)
        min_scores = (
            self.scores[query_idx, -1]
            - _DISTANCE_TOLERANCE / self._to_cosine[query_idx]
        )
        rows, slots = np.nonzero(
            self._queries[query_idx] @ self._vectors[start:end].T >= min_scores[:, None]
        )
        is_not_self = self.query_ids[query_idx[rows]] != self._vec_ids[start + slots]
        match_idx, slots = query_idx[rows[is_not_self]], start + slots[is_not_self]
        if len(match_idx):
            # Matrix multiplication may round identical vectors differently. Summing in a fixed order preserves ties.
            self._keep_best(
                match_idx,
                slots,
                sum(
                    q[match_idx] * v[slots]
                    for q, v in zip(self._queries.T, self._vectors.T)
                ),
            )

    def _keep_best(
        self, match_idx: np.ndarray, slots: np.ndarray, products: np.ndarray
    ) -> None:
        query_idx, starts, row, counts = np.unique(
            match_idx, return_index=True, return_inverse=True, return_counts=True
        )
        k = self.ids.shape[1]
        padding = ((0, 0), (0, counts.max()))
        ids = np.pad(self.ids[query_idx], padding)
        scores = np.pad(self.scores[query_idx], padding, constant_values=-np.inf)
        insert_at = row, k + np.arange(len(match_idx)) - starts[row]
        ids[insert_at], scores[insert_at] = self._vec_ids[slots], products
        top_k = np.lexsort((ids, -scores))[:, :k]
        self.ids[query_idx], self.scores[query_idx] = np.take_along_axis(
            ids, top_k, 1
        ), np.take_along_axis(scores, top_k, 1)


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df.filter(F.exists("embedding", lambda x: x != 0)))


@dataclass(frozen=True)
class VantageIndex:
    """A sharded vantage-point tree index.

    ``trees`` has one row per vector: ``vec_id``, ``embedding``, ``shard``, ``slot`` and ``radius``.

    Indexed rows and queries are both dropped if the id is null, or if the vector is null, empty, all zeros or has a
    null or non-finite component. Rows are deduplicated by id. Shorter vectors are zero-padded.
    """

    trees: DataFrame
    n_shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_rows: int = 32_768, leaf_size: int = 64
    ) -> "VantageIndex":
        vectors, n_rows = materialize(_filter_nonzero_vectors(vectors))
        n_shards = shard_count(n_rows, shard_rows)
        sharded = vectors.withColumn("shard", vector_partition_id(n_shards))

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            return build_vp_tree(shard, leaf_size)

        trees = sharded.groupBy("shard").applyInArrow(
            build_shard_tree, f"{sharded.schema.toDDL()}, slot long, radius double"
        )
        return cls(materialize(trees)[0], n_shards)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        relaxation: float = 2.0,
        block_rows: int = 8_192,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score`` (the exact inner product).

        A subtree is pruned if ``relaxation`` times its distance lower bound exceeds the current k-th best distance.
        With a relaxation of 1 the search is exact; otherwise each result's distance is within that factor of the true
        neighbour's. A query never matches the vector with its own id, and ties are broken by the smaller id.
        """
        if relaxation < 1 or k < 1:
            raise ValueError("k and relaxation must be at least 1")

        def search_block(tree: pa.Table, block: pa.Table) -> dict:
            result = TreeSearch(tree, block, k, relaxation).run()
            hits = np.nonzero(result.scores > -np.inf)
            return {
                "query_id": result.query_ids[hits[0]],
                "vec_id": result.ids[hits],
                "score": result.scores[hits],
            }

        queries, n_queries = materialize(_filter_nonzero_vectors(queries))
        schema = "query_id long, vec_id long, score double"
        n_blocks = n_queries // block_rows + 1
        return rank_top_k(
            map_shard_block_pairs(
                self.trees, self.n_shards, queries, n_blocks, search_block, schema
            ),
            k,
        )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours in ``retrieved``, or 1 if there are none.

    Use this to tune ``relaxation``.
    """
    pairs = exact.select("query_id", "vec_id").join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return pairs.agg(
        F.coalesce(F.try_divide(F.count("rank"), F.count("*")), F.lit(1.0))
    ).first()[0]
