"""Load files and directories using the appropriate reader for their format."""

from collections.abc import Iterable
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise import filesystem
from slatewise.sources.decoders import DECODERS
from slatewise.sources.sheets import (
    decode_sheets,
    get_file_metadata,
    infer_typed_table,
    extract_typed_records,
)
from slatewise.workspace import reusable

_DELIMITED_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "inferSchema": True,
}
_READER_OPTIONS = {
    ".csv": {"format": "csv", "sep": ","} | _DELIMITED_OPTIONS,
    ".tsv": {"format": "csv", "sep": "\t"} | _DELIMITED_OPTIONS,
    ".json": {"format": "json", "multiLine": True},
    ".parquet": {"format": "parquet"},
}


def _validate_format(file_format: str) -> str:
    suffix = "." + file_format.lower().removeprefix(".")
    if suffix not in DECODERS:
        raise ValueError(
            f"Cannot read the format '{file_format}'; choose from {', '.join(DECODERS)}"
        )
    return suffix


def _resolve_existing_path(
    spark: SparkSession, path: str, base_dir: str | None = None
) -> str:
    candidates = [path, f"{base_dir}/{path}"] if base_dir else [path]
    for candidate in candidates:
        if filesystem.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"There is no file or folder {' or '.join(candidates)}")


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, into one row per file. ``file_id`` increases with modification time."""
    files_df = spark.read.load(
        _resolve_existing_path(spark, path),
        format="binaryFile",
        recursiveFileLookup=True,
    )
    landed_at = F.col("modificationTime").cast("timestamp_ntz")
    file_id = F.concat_ws(
        " ", F.lpad(F.unix_millis("modificationTime"), 15, "0"), "path"
    ).alias("file_id")
    return files_df.select(
        file_id,
        F.col("path").alias("file_path"),
        landed_at.alias("landed_at"),
        "content",
    )


def load_sheets(
    spark: SparkSession, path: str, schema: str, file_format: str | None = None
) -> DataFrame:
    """Load a directory of mixed-format sheets, adding ``file_path`` and ``row_no``. Unreadable files are skipped."""
    sheets = decode_sheets(
        read_landed_files(spark, path),
        ["file_path"],
        file_format and _validate_format(file_format),
    )
    return extract_typed_records(sheets, ["file_path"], schema)


def load_workbooks(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Load a directory of Excel workbooks like ``load_sheets``, adding each one's ``date_system`` (1900 or 1904)."""
    sheets = decode_sheets(read_landed_files(spark, path), ["file_path"], ".xlsx")
    return extract_typed_records(sheets, ["file_path", "date_system"], schema)


def _has_column_oriented_json(spark: SparkSession, path: str) -> bool:
    """Check whether any file at ``path`` looks like column-oriented JSON, which Spark would read as a single record.

    Such input is routed to the sheet decoder, which detects the layout of each file separately.
    """
    starts_with_brace = F.col("content").cast("string").rlike(r"\A[^\[{]*+\{")
    return not read_landed_files(spark, path).filter(starts_with_brace).isEmpty()


def _load_with_decoder(
    spark: SparkSession, path: str, suffix: str, schema: str | None
) -> DataFrame:
    sheets = reusable(
        decode_sheets(read_landed_files(spark, path), ["file_path"], suffix)
    )
    failed_file = get_file_metadata(sheets).filter(F.col("problem").isNotNull()).first()
    if failed_file:
        raise ValueError(f"{failed_file.file_path}: {failed_file.problem}")
    return (
        extract_typed_records(sheets, [], schema).drop("row_no")
        if schema
        else infer_typed_table(sheets)
    )


def load(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    schema: str | None = None,
    base_dir: str | None = None,
    **options,
) -> DataFrame:
    """Load a CSV, TSV, JSON, Parquet or Excel file, or a directory of files in the same format.

    The format defaults to the path's suffix. If the path does not exist, it is resolved relative to ``base_dir``.
    Providing a ``schema`` skips schema inference. ``options`` are passed to Spark's reader; ``multiLine=False``
    reads JSON Lines, and makes large delimited files splittable provided their values contain no line breaks.
    """
    path = _resolve_existing_path(spark, path, base_dir)
    suffix = _validate_format(file_format or PurePosixPath(path).suffix)
    is_multiline_json = suffix == ".json" and options.get("multiLine", True)
    if suffix == ".xlsx" or (
        is_multiline_json and _has_column_oriented_json(spark, path)
    ):
        return _load_with_decoder(spark, path, suffix, schema)
    return spark.read.load(path, schema=schema, **(_READER_OPTIONS[suffix] | options))


def load_tables(
    spark: SparkSession, paths: Iterable[str], **kwargs
) -> dict[str, DataFrame]:
    """Load each path into a dict keyed by file stem. If stems collide, the last path takes precedence."""
    return {PurePosixPath(path).stem: load(spark, path, **kwargs) for path in paths}


def list_datasets(spark: SparkSession, directory: str) -> dict[str, str]:
    """Map dataset names to paths for all entries in ``directory`` with a supported suffix."""
    names = map(PurePosixPath, filesystem.list_names(spark, directory))
    return {
        name.stem: f"{directory}/{name}"
        for name in names
        if name.suffix.lower() in DECODERS
    }


def load_dataset(spark: SparkSession, directory: str, name: str, **kwargs) -> DataFrame:
    """Load a dataset from ``list_datasets`` by name, in any supported format."""
    paths = list_datasets(spark, directory)
    if name not in paths:
        raise FileNotFoundError(f"Dataset '{name}' is not in {directory}")
    return load(spark, paths[name], **kwargs)
