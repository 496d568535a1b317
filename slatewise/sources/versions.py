"""Versioned outputs: each write adds a new version instead of overwriting data.

Data is written to a new subdirectory and becomes visible once a small JSON manifest entry is committed. If a run fails
midway, readers still see the previous version. Writes never delete data.
"""

import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slatewise import filesystem

log = logging.getLogger(__name__)


class VersionedFolder:
    """Stores each version's data in ``<path>/<version>/`` and its metadata in ``<path>/_entries/<version>.json``.

    With ``sole_writer``, the version list is cached; otherwise it is listed from storage on every call. Instances
    that share the same ``own`` directory manager can delete each other's versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sole_writer: bool = False,
        own: filesystem.TempDirManager | None = None,
    ):
        self.spark, self.path = spark, path
        self._entries = f"{path}/_entries"
        self._written = own or filesystem.TempDirManager()
        self._sole_writer = sole_writer
        self._remembered = []

    def versions(self) -> list[str]:
        """Return the committed versions, oldest first."""
        if self._remembered:
            return self._remembered
        return [
            name.removesuffix(".json")
            for name in filesystem.list_names(self.spark, self._entries)
        ]

    def location(self, version: str) -> str:
        return f"{self.path}/{version}"

    def entry(self, version: str) -> dict:
        metadata = json.loads(
            filesystem.read_text(self.spark, f"{self._entries}/{version}.json")
        )
        return metadata | {"version": version, "location": self.location(version)}

    def latest(self) -> dict | None:
        versions = self.versions()
        return self.entry(versions[-1]) if versions else None

    def add(self, write_fn: Callable[[str], dict]) -> dict:
        """Call ``write_fn`` with a new location, then commit the version with the metadata it returns."""
        prior_versions = self.versions()
        version_number = (
            int(prior_versions[-1].split("-")[0]) + 1 if prior_versions else 1
        )
        location = self._written.new(self.path, f"{version_number:010d}")
        version = location.rsplit("/", 1)[1]
        metadata = write_fn(location) | {"created_at": datetime.now(UTC).isoformat()}
        filesystem.create_text_atomically(
            self.spark, self._entries, f"{version}.json", json.dumps(metadata, indent=1)
        )
        if self._sole_writer:
            self._remembered = [*prior_versions, version]
        return metadata | {"version": version, "location": location}

    def remove_own_data(self) -> None:
        """Delete the data files of the versions tracked by this instance's directory manager."""
        self._written.remove_all(self.spark)


def read_version(spark: SparkSession, entry: dict) -> DataFrame:
    """Read a version's Parquet data using the schema recorded in its manifest entry."""
    schema = StructType.fromJson(entry["schema"])
    return spark.read.schema(schema).parquet(entry["location"]).to(schema.toNullable())


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the latest version of the table at ``path`` and return a DataFrame that reads it back."""

    def write_parquet(location: str) -> dict:
        df.write.parquet(location, partitionBy=list(partition_by))
        return {"schema": df.schema.jsonValue()}

    return read_version(
        df.sparkSession, VersionedFolder(df.sparkSession, path).add(write_parquet)
    )


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest version of a published table, or return None if it has no versions."""
    entry = VersionedFolder(spark, path).latest()
    return read_version(spark, entry) if entry else None


def read_appended(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the union of all versions of an append-only table, or return None if it has no versions."""
    folder = VersionedFolder(spark, path)
    locations = list(map(folder.location, folder.versions()))
    return spark.read.parquet(*locations) if locations else None


def append_new_rows(df: DataFrame, path: str, key: str) -> None:
    """Append only the rows whose ``key`` is not already in the table, so reruns are idempotent."""
    existing_df = read_appended(df.sparkSession, path)
    publish(df.join(existing_df, key, "anti") if existing_df else df, path)


def publish_report(spark: SparkSession, path: str, /, **figures) -> None:
    """Store and log the summary metrics of a run."""
    VersionedFolder(spark, path).add(lambda _: {"figures": figures})
    log.info("%s: %s", path, figures)


def read_report(spark: SparkSession, path: str) -> dict | None:
    """Return the summary metrics of the latest run, or None if there is no report."""
    entry = VersionedFolder(spark, path).latest()
    return entry["figures"] if entry else None
