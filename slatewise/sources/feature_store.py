"""Named, versioned feature sets stored as Parquet."""

import re
from collections import defaultdict
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise import filesystem
from slatewise.functions.hashing import checksum
from slatewise.operators.frames import create_literal_df
from slatewise.sources.versions import VersionedFolder, read_version
from slatewise.workspace import write_measured

_CATALOG_COLUMNS = {
    "name": "string",
    "version": "string",
    "location": "string",
    "columns": "array<string>",
    "n_rows": "bigint",
    "n_columns": "int",
    "description": "string",
    "created_at": "string",
    "checksum": "string",
}

# Keyed by feature set path, so a reopened store can still identify the versions written by this process.
_written_in_this_run: dict[str, filesystem.TempDirManager] = defaultdict(
    filesystem.TempDirManager
)


class FeatureStore:
    """A directory of versioned feature sets. Saving never modifies earlier versions, so they remain loadable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, name: str) -> VersionedFolder:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"'{name}' cannot name a feature set; use letters, digits, dots, dashes and underscores"
            )
        path = f"{self.path}/{name}"
        return VersionedFolder(
            self.spark,
            path,
            own=_written_in_this_run[filesystem.qualify_path(self.spark, path)],
        )

    def save(self, name: str, df: DataFrame, description: str = "") -> str:
        """Save a new feature set version and return its ID. Row count and checksum are computed during the write."""

        def write_version(location: str) -> dict:
            metrics = write_measured(
                df, location, n_rows=F.count("*"), checksum=checksum(df)
            )
            schema_metadata = {
                "columns": df.columns,
                "n_columns": len(df.columns),
                "schema": df.schema.jsonValue(),
            }
            return (
                {"name": name, "description": description} | metrics | schema_metadata
            )

        return self._folder(name).add(write_version)["version"]

    def history(self, name: str) -> list[dict]:
        """Return the metadata of each version saved since the feature set was last deleted, oldest first."""
        folder = self._folder(name)
        newest_first = map(folder.entry, reversed(folder.versions()))
        return list(takewhile(lambda entry: not entry.get("deleted"), newest_first))[
            ::-1
        ]

    def names(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, self.path)
            if self.history(name)
        ]

    def describe(self, name: str, version: str | None = None) -> dict:
        """Return the metadata of a feature set version (default: latest). Raises ``KeyError`` if it does not exist."""
        entries = [
            entry for entry in self.history(name) if version in (None, entry["version"])
        ]
        if not entries:
            error_prefix = (
                f"Version {version} of feature set" if version else "Feature set"
            )
            raise KeyError(
                f"{error_prefix} '{name}' is not in the store, which holds {self.names()}"
            )
        return entries[-1]

    def load(self, name: str, version: str | None = None) -> DataFrame:
        """Load a feature set version (default: latest)."""
        return read_version(self.spark, self.describe(name, version))

    def catalog(self) -> DataFrame:
        """Return one row per feature set, describing its latest version."""
        rows = [
            [entry[column] for column in _CATALOG_COLUMNS]
            for entry in map(self.describe, self.names())
        ]
        return create_literal_df(
            self.spark, rows, ", ".join(map(" ".join, _CATALOG_COLUMNS.items()))
        )

    def delete(self, name: str) -> list[str]:
        """Delete all versions of a feature set by writing a tombstone. An unknown name is a no-op.

        Files written by this run are removed. Versions from earlier runs can no longer be loaded, but other jobs
        may still be reading their files, so their locations are returned for cleanup by the storage retention policy.
        """
        deleted_entries = self.history(name)
        if deleted_entries:
            self._folder(name).add(lambda _: {"deleted": True})
            self._folder(name).remove_own_data()
        return [
            entry["location"]
            for entry in deleted_entries
            if filesystem.exists(self.spark, entry["location"])
        ]
