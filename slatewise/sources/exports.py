"""CSV, TSV and JSON exports that round-trip without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slatewise.operators.frames import nan_to_null
from slatewise.sources.versions import VersionedFolder

_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_DELIMITED_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_FORMAT_OPTIONS = {
    "csv": {"format": "csv", "sep": ","} | _DELIMITED_OPTIONS,
    "tsv": {"format": "csv", "sep": "\t"} | _DELIMITED_OPTIONS,
    "json": {"format": "json", "ignoreNullFields": False},
}

# Cells may contain line breaks, so delimited files are not splittable. Keep each file small enough for one task.
_ROWS_PER_FILE = 2_000_000


def export_table(df: DataFrame, path: str, file_format: str) -> str:
    """Export ``df`` as CSV, TSV or JSON Lines, superseding any previous export, and return the output directory."""
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"Cannot export as '{file_format}'; choose from {sorted(_FORMAT_OPTIONS)}"
        )

    def write_version(location: str) -> dict:
        nan_to_null(df).write.save(
            location,
            maxRecordsPerFile=_ROWS_PER_FILE,
            **_FORMAT_OPTIONS[file_format],
            **_TIMESTAMP_OPTIONS,
        )
        return {"format": file_format, "schema": df.schema.jsonValue()}

    return VersionedFolder(df.sparkSession, path).add(write_version)["location"]


def load_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest export at ``path`` using the schema it was written with."""
    entry = VersionedFolder(spark, path).latest()
    if entry is None:
        raise FileNotFoundError(f"There is no export at {path}")
    return spark.read.load(
        entry["location"],
        schema=StructType.fromJson(entry["schema"]),
        **_FORMAT_OPTIONS[entry["format"]],
    )
