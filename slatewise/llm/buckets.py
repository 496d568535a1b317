"""Shuffle large numbers of small records by packing them into one Spark row per batch slice and bucket."""

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatewise.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

BUCKETED_SCHEMA = "bucket long, records binary"

# Fields that identify the document and word position of a record, in sort-key order.
DOCUMENT_FIELDS = [("has_id", "?"), ("doc_id", "i8"), ("digest", "i4")]
LOCATION_FIELDS = [*DOCUMENT_FIELDS, ("position", "i4")]


def to_records(columns: Mapping, dtype: np.dtype) -> np.ndarray:
    """Build a structured array from columns named after the fields of ``dtype``, zero-filling the other fields.

    ``dtype`` must include ``LOCATION_FIELDS``.
    """
    doc_ids = columns["doc_id"]
    records = np.zeros(len(doc_ids), dtype)
    for name, values in {
        **columns,
        "has_id": doc_ids.is_valid(),
        "doc_id": doc_ids.fill_null(0),
    }.items():
        records[name] = np.asarray(values)
    return records


def get_location_columns(records: np.ndarray, prefix: str = "") -> dict:
    doc_ids = pa.array(records["doc_id"].copy(), mask=~records["has_id"])
    return {f"{prefix}doc_id": doc_ids} | {
        prefix + name: records[name].copy() for name in ("digest", "position")
    }


def get_sort_keys(records: np.ndarray, fields: list[tuple]) -> list[np.ndarray]:
    """Return the ``np.lexsort`` keys that sort records by ``fields``."""
    return [records[name].copy() for name, _ in reversed(fields)]


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket ID using its upper 32 bits."""
    return ((hashes.view(np.uint64) >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def partition_records(records: np.ndarray, bucket_ids: np.ndarray) -> dict:
    """Partition records by bucket, returning ``BUCKETED_SCHEMA`` columns with one row per non-empty bucket."""
    counts = np.bincount(bucket_ids)
    sorted_records = records.take(np.argsort(bucket_ids, kind="stable"))
    offsets = records.itemsize * lengths_to_offsets(counts[counts > 0])
    return {
        "bucket": np.flatnonzero(counts),
        "records": to_binary_array(sorted_records.view(np.uint8), offsets),
    }


def map_buckets(
    df: DataFrame, dtype: np.dtype, func: Callable[[np.ndarray], Mapping], schema: str
) -> DataFrame:
    """Group by bucket and apply ``func`` to each bucket's records to produce the columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return pa.table(
            func(
                get_bytes_and_offsets(bucket["records"].combine_chunks())[0].view(dtype)
            ),
            schema=arrow_schema,
        )

    return df.groupBy("bucket").applyInArrow(process_bucket, schema)
