"""Jobs that ingest uploaded files and export tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators.contests import deduplicate_contests, upsert
from slatewise.operators.frames import union_with_label
from slatewise.operators.validation import PRESET_RULES
from slatewise.sources import sheets
from slatewise.sources.exports import export_table, load_export
from slatewise.sources.sheet_checks import check_sheets
from slatewise.sources.tables import RAW_TABLES, read_table
from slatewise.sources.versions import publish, read_published
from slatewise.workspace import map_concurrently, materialize, output_folder

_CONTEST_SCHEMA = RAW_TABLES["contests"].schema


def load_uploaded_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load uploads in all five supported formats into one typed table. Also writes the list of skipped files."""
    folder = output_folder(spark, output_dir)
    files = read_table(spark, data_dir, "uploaded_files")
    decoded_df, _ = materialize(sheets.decode_sheets(files, ["file_id", "file_path"]))
    publish(
        sheets.get_file_metadata(decoded_df)
        .select("file_id", "file_path", "problem")
        .dropna(),
        f"{folder}/skipped_files",
    )
    return publish(
        sheets.extract_typed_records(decoded_df, ["file_id"], _CONTEST_SCHEMA),
        f"{folder}/uploaded_contests",
    )


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploaded datasets by name, with their sizes and column types."""
    return sheets.catalog(read_table(spark, data_dir, "uploaded_files"))


def infer_upload_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV and TSV upload, and flag columns that are too sparse to keep."""
    files = read_table(spark, data_dir, "uploaded_files")
    delimited_files = files.filter(
        sheets.file_suffix(F.col("file_path")).isin(".csv", ".tsv")
    )
    return sheets.column_types(
        sheets.decode_sheets(delimited_files, ["file_id"]), "file_id"
    )


def merge_contest_uploads(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert uploads that pass contest validation into the stored contest table, and quarantine the rest."""
    folder = output_folder(spark, output_dir)
    files = read_table(spark, data_dir, "uploaded_files")
    decoded_df, _ = materialize(
        sheets.decode_sheets(files, ["file_id", "file_path", "landed_at"])
    )
    checks_df = check_sheets(decoded_df, PRESET_RULES["contests"])
    quarantined_df = publish(
        checks_df.filter(F.size("failed_checks") > 0), f"{folder}/quarantined_files"
    )

    valid_df = decoded_df.join(quarantined_df, "file_id", "anti")
    updates_df = sheets.extract_typed_records(
        valid_df, ["file_id", "landed_at"], _CONTEST_SCHEMA
    ).drop("row_no")
    existing_df = read_published(spark, f"{folder}/contests") or deduplicate_contests(
        read_table(spark, data_dir, "contests")
    )
    merged_df = upsert(
        existing_df, updates_df.withColumnRenamed("file_id", "source_file_id")
    )
    return publish(merged_df, f"{folder}/contests").drop("landed_at")


def export_entries_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export all entries as CSV and TSV, then read both exports back and return their union."""
    folder = output_folder(spark, output_dir)
    entries = read_table(spark, data_dir, "user_entries")
    paths = {
        file_format: f"{folder}/entries_{file_format}" for file_format in ("csv", "tsv")
    }
    map_concurrently(
        spark,
        lambda file_format: export_table(entries, paths[file_format], file_format),
        paths,
    )
    return union_with_label(
        {file_format: load_export(spark, path) for file_format, path in paths.items()},
        "file_format",
    )


def export_profiles_json(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the user profiles as JSON records with explicit nulls, then read the export back and return it."""
    path = f"{output_folder(spark, output_dir)}/profiles_json"
    export_table(read_table(spark, data_dir, "user_profiles"), path, "json")
    return load_export(spark, path)
