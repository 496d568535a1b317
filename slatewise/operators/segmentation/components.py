"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.operators.keyed import broadcast_if_few, lookup
from slatewise.workspace import materialize

_EDGES_PER_TASK = 250_000


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into a union-find array in which ``roots[i]`` is the smallest index connected to ``i``."""
    roots, endpoints = roots.copy(), roots[np.stack([left, right])]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a batch of edges to the lowest-hash node reachable within that batch."""
    for batch in batches:
        a, b, hash_a, hash_b = (column.to_numpy() for column in batch.columns)
        hashes, first_indices, endpoints = np.unique(
            np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
        )
        nodes = np.concatenate([a, b])[first_indices]
        roots = union_components(np.arange(len(hashes)), *endpoints.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[roots], "hash": hashes[roots]}
        )


def map_nodes_to_components(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its component ID. Unmatched nodes keep their own ID."""
    joined_df = lookup(df, components_df.toDF(node_col, "_component"), [node_col])
    return joined_df.withColumn(node_col, F.coalesce("_component", node_col)).drop(
        "_component"
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _contract_graph(edges_df: DataFrame, depth: int) -> DataFrame:
    edges_df, n_edges = materialize(edges_df)
    if not n_edges:
        return edges_df.toDF("node", "component").limit(0)
    # The graph shrinks quickly, so scale the number of tasks and files down with it.
    n_partitions = n_edges // _EDGES_PER_TASK + 2
    hashed_df = edges_df.select(
        "a",
        "b",
        *[
            F.xxhash64(F.lit(depth), endpoint).alias(f"hash_{endpoint}")
            for endpoint in "ab"
        ],
    )
    local_roots_df = hashed_df.coalesce(n_partitions).mapInArrow(
        _find_local_roots, "node long, leader long, hash long"
    )
    roots_df = local_roots_df.groupBy("node").agg(
        F.min_by("leader", "hash").alias("component")
    )
    mapping_df, n_nodes = materialize(roots_df.coalesce(n_partitions))
    lookup_df = broadcast_if_few(mapping_df, n_nodes)
    contracted_df = _deduplicate_edges(
        map_nodes_to_components(
            map_nodes_to_components(edges_df, "a", lookup_df), "b", lookup_df
        )
    ).coalesce(n_partitions)
    return map_nodes_to_components(
        mapping_df, "component", _contract_graph(contracted_df, depth + 1)
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` for an undirected graph with long edge columns ``a`` and ``b``.

    A component is identified by one of its nodes. Each round merges every node into the lowest-hash node reachable
    within a batch of edges, whose hash is no greater than any neighbour's. This shrinks any graph, including long
    chains, by a constant factor per round until no edges remain.
    """
    return _contract_graph(_deduplicate_edges(edges_df), 0)
