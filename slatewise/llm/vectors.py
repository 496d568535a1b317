"""Helpers for comparing queries against every vector in a table, one (vector shard, query block) pair at a time."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatewise.llm.arrays import get_lengths
from slatewise.operators.keyed import top_per_key

_MIN_SHARDS = 8


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for rows with a non-null id and no null or non-finite vector component.

    Rows are deduplicated by id, keeping the vector that sorts first.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    valid_df = df.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & is_finite
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def shard_count(n_rows: int, rows_per_shard: int) -> int:
    return max(_MIN_SHARDS, -(-n_rows // rows_per_shard))


def vector_partition_id(n_partitions: int) -> Column:
    """Hash ``vec_id`` to a partition id. The embedding is ignored, so duplicate vectors do not cause skew."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def to_padded_matrix(
    vectors: pa.ChunkedArray, dtype: type, min_width: int = 1
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector and to at least ``min_width`` columns."""
    vectors = vectors.combine_chunks()
    lengths = get_lengths(vectors)
    matrix = np.zeros((len(vectors), max(min_width, lengths.max())), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def map_shard_block_pairs(
    shards: DataFrame,
    n_shards: int,
    queries: DataFrame,
    n_blocks: int,
    func: Callable[[pa.Table, pa.Table], dict],
    schema: str,
) -> DataFrame:
    """Split ``queries`` into ``n_blocks`` blocks and apply ``func`` to every non-empty (``shard``, block) pair."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_pair(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            pa.table(func(shard, block), arrow_schema)
            if len(shard) and len(block)
            else arrow_schema.empty_table()
        )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = shards.withColumn("block", explode_range(n_blocks)).groupBy("shard", "block")
    right = queries.withColumn("block", vector_partition_id(n_blocks)).withColumn(
        "shard", explode_range(n_shards)
    )
    return left.cogroup(right.groupBy("shard", "block")).applyInArrow(
        process_pair, schema
    )


def rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k``; ties go to the smaller id."""
    top_k = top_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")
