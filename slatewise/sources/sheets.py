"""Ingest landing directories containing many small sheets in mixed formats.

Spark's file readers assume a single format and header, and fail the job on a corrupt file. Uploads vary from file
to file, so each is decoded to string cells inside a task, and all further processing uses the DataFrame API.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slatewise.functions.text import DECIMAL_PATTERN, infer_common_type, parse_as
from slatewise.operators.cleaning import infer_and_cast_types
from slatewise.sources.decoders import DECODERS, Sheet, UnreadableSheetError, decode
from slatewise.workspace import use_every_core

_FILE_SCHEMA = "problem string, header array<string>, n_rows bigint, date_system int"
_BLOCK_SCHEMA = f"{_FILE_SCHEMA}, first_row int, records array<array<string>>"
_BLOCK_RECORDS = 1_000
_BLOCKS_PER_BATCH = 256


def file_suffix(path: Column) -> Column:
    """Return the lowercase file extension, including the leading dot."""
    return F.lower(F.regexp_extract(path, r"(\.[^./]*)\z", 1))


def file_stem(path: Column) -> Column:
    """Return the file name without its directory or final extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")


def _decode_blocks(
    content: bytes | None, suffix: str
) -> Iterator[tuple[dict, pa.Array]]:
    sheet, error_message = Sheet([], [], 0), None
    if suffix not in DECODERS:
        error_message = "unsupported format"
    elif not content:
        error_message = "empty file"
    else:
        try:
            sheet = decode(content, suffix)
        except UnreadableSheetError as error:
            error_message = f"unreadable: {error}"
    metadata = {
        "problem": error_message,
        "header": sheet.header,
        "n_rows": sheet.n_rows,
        "date_system": sheet.date_system,
    }
    records = sheet.records()
    for start in range(0, max(sheet.n_rows, 1), _BLOCK_RECORDS):
        yield metadata | {"first_row": start + 1}, records[
            start : start + _BLOCK_RECORDS
        ]


def _blocks_to_arrow_columns(
    blocks: Sequence[tuple[dict, pa.Array]], schema: pa.Schema
) -> list[pa.Array]:
    metadata, records = zip(*blocks)
    records_array = pa.ListArray.from_arrays(
        list(accumulate(map(len, records), initial=0)), pa.concat_arrays(records)
    )
    return [*pa.RecordBatch.from_pylist(metadata, schema).columns[:-1], records_array]


def decode_sheets(
    files: DataFrame, keep_cols: Sequence[str], file_format: str | None = None
) -> DataFrame:
    """Decode ``content`` into blocks of string records, using ``file_format`` or else the suffix of ``file_path``.

    Every file yields at least one block, with ``first_row`` starting at 1. Each block includes the file's
    ``keep_cols``, ``header``, ``n_rows``, ``date_system`` (workbooks only) and ``problem`` (the decode error, if any).
    """
    suffix = F.lit(file_format) if file_format else file_suffix(F.col("file_path"))
    block_schema = StructType.fromDDL(_BLOCK_SCHEMA)
    arrow_schema = to_arrow_schema(block_schema)
    keep_cols = list(keep_cols)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices, blocks = [], []
            for index, (content, extension) in enumerate(
                zip(batch["content"], batch["_suffix"].to_pylist())
            ):
                blocks += _decode_blocks(content.as_py(), extension)
                file_indices += [index] * (len(blocks) - len(file_indices))
                if len(blocks) >= _BLOCKS_PER_BATCH or index == batch.num_rows - 1:
                    columns = batch.select(keep_cols).take(
                        file_indices
                    ).columns + _blocks_to_arrow_columns(blocks, arrow_schema)
                    yield pa.record_batch(columns, names=keep_cols + arrow_schema.names)
                    file_indices, blocks = [], []

    output_schema = StructType(
        files.select(*keep_cols).schema.fields + block_schema.fields
    )
    repartitioned_df = use_every_core(files, *keep_cols, "file_path")
    return repartitioned_df.select(
        *keep_cols, "content", suffix.alias("_suffix")
    ).mapInArrow(decode_batches, output_schema)


def get_file_metadata(sheets: DataFrame) -> DataFrame:
    """Return one row of metadata per decoded file, without its records."""
    return sheets.where(F.col("first_row") == 1).drop("first_row", "records")


def extract_text_records(
    sheets: DataFrame, keep_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per record with its ``row_no`` in the file and ``columns`` as strings. Missing columns are null."""
    col_indices = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in columns]
    )
    indexed_df = sheets.select(
        *keep_cols, "first_row", "records", col_indices.alias("_places")
    )
    records_df = indexed_df.select(
        *keep_cols,
        "first_row",
        "_places",
        F.posexplode("records").alias("_offset", "_cells"),
    )
    value_cols = [
        F.get("_cells", F.col("_places")[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    return records_df.select(
        *keep_cols, (F.col("first_row") + F.col("_offset")).alias("row_no"), *value_cols
    )


def extract_typed_records(
    sheets: DataFrame, keep_cols: Sequence[str], schema: str
) -> DataFrame:
    """Cast the output of ``extract_text_records`` to ``schema``. Values that cannot be cast become null."""
    fields = StructType.fromDDL(schema)
    records_df = extract_text_records(sheets, keep_cols, fields.names)
    return records_df.withColumns(
        {
            field.name: parse_as(records_df[field.name], field.dataType)
            for field in fields
        }
    )


def _cells(sheets: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    records_df = sheets.select(*keep_cols, "header", F.explode("records").alias("cell"))
    return records_df.select(
        *keep_cols, F.inline(F.arrays_zip(F.col("header").alias("column_name"), "cell"))
    )


def column_types(sheets: DataFrame, file_key: str) -> DataFrame:
    """Profile each column of each file: row count, null count, whether it is mostly null, and inferred type."""
    n_missing = F.count("*") - F.count("cell")
    return (
        _cells(sheets, [file_key])
        .groupBy(file_key, "column_name")
        .agg(
            F.count("*").alias("n_rows"),
            n_missing.alias("n_missing"),
            (2 * n_missing > F.count("*")).alias("is_sparse"),
            infer_common_type(F.col("cell")).alias("inferred_type"),
        )
    )


def _get_latest_file_per_dataset(files: DataFrame) -> DataFrame:
    """Select the supported file with the highest ``file_id`` for each ``dataset``, without reading file contents."""
    supported_df = files.where(file_suffix(F.col("file_path")).isin(*DECODERS))
    datasets_df = supported_df.withColumn("dataset", file_stem(F.col("file_path")))
    return datasets_df.join(
        datasets_df.groupBy("dataset").agg(F.max("file_id").alias("file_id")),
        "file_id",
        "semi",
    )


def catalog(files: DataFrame) -> DataFrame:
    """Return row counts and total, numeric and categorical column counts for datasets whose latest file is readable."""
    sheets = decode_sheets(
        _get_latest_file_per_dataset(files), ["dataset", "file_id"]
    ).where(F.col("problem").isNull())
    non_numeric_cols = F.filter(
        "header",
        lambda _, index: F.exists(
            "records", lambda record: ~record[index].rlike(DECIMAL_PATTERN)
        ),
    )
    return (
        sheets.withColumns(
            {
                "n_columns": F.size("header"),
                "text_column": F.explode_outer(non_numeric_cols),
            }
        )
        .groupBy("dataset", "file_id", "n_rows", "n_columns")
        .agg(
            (F.col("n_columns") - F.count_distinct("text_column"))
            .cast("int")
            .alias("numeric_columns"),
            F.count_distinct("text_column").cast("int").alias("categorical_columns"),
        )
    )


def infer_typed_table(sheets: DataFrame) -> DataFrame:
    """Combine decoded sheets into one table with the union of their columns, inferring each column's type."""
    headers_df = get_file_metadata(sheets).select(
        F.posexplode("header").alias("place", "name")
    )
    columns_df = (
        headers_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .orderBy("place", "name")
    )
    return infer_and_cast_types(
        extract_text_records(
            sheets, [], [row.name for row in columns_df.collect()]
        ).drop("row_no")
    )


def load_catalog_dataset(files: DataFrame, dataset: str) -> DataFrame:
    """Load a dataset from the ``catalog`` by name."""
    sheets = decode_sheets(
        _get_latest_file_per_dataset(files).where(F.col("dataset") == dataset),
        ["file_id"],
    )
    if sheets.where(F.col("problem").isNull()).isEmpty():
        raise FileNotFoundError(f"No readable file has landed for dataset '{dataset}'")
    return infer_typed_table(sheets)
