"""Helpers for document tables with arbitrary extra columns and possibly null or duplicate ids."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatewise.llm.arrays import SLICE_SIZE, slice_batches
from slatewise.operators.frames import alias_columns


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, the full text and any ``extra_columns``."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty(), *extra_columns)


def text_digest() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty()).alias("digest")


def wrap_in_struct(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``extra_columns`` alongside it, avoiding name collisions."""
    return docs.select(F.struct("*").alias("row"), *alias_columns(extra_columns))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    column: str | None = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to Arrow batches of ``df``, sliced to bound the ``size`` of ``column`` if one is given.

    Individual values are never split. ``func`` returns a mapping of names to columns. Any ``schema`` columns it omits
    are passed through from the input.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, size) if column else batches:
            columns = dict(zip(batch.schema.names, batch.columns)) | dict(func(batch))
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema)
