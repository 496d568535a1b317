"""Versioned storage for trained models: one directory per model, with a new current version for each training run."""

import logging
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from slatewise import filesystem
from slatewise.models.base import Model
from slatewise.operators.frames import create_literal_df
from slatewise.sources.versions import VersionedFolder, publish_report, read_report

log = logging.getLogger(__name__)

SomeModel = TypeVar("SomeModel", bound=Model)

_LISTING_SCHEMA = "model string, version string, n_features int, n_samples bigint, metric string, metric_value double"


class ModelNotFoundError(LookupError):
    """Raised when the registry has no trained version of a model."""


class ModelRegistry:
    """Stores models under ``path``, each with its features, metrics and row count."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def save(
        self,
        model: Model,
        n_samples: int,
        metrics: dict[str, float | None],
        **provenance,
    ) -> None:
        """Save ``model`` as the current version, recording its training data and settings from ``provenance``.

        Readers see the previous version until the new one is fully written.
        """

        def write_version(location: str) -> dict:
            model.save(location)
            return {
                "model_type": type(model).__name__,
                "model_version": model.version,
                "features": model.features,
                "n_samples": n_samples,
                "headline_metric": model.headline_metric,
                "metrics": metrics,
                **provenance,
            }

        self._folder(model.name).add(write_version)
        log.info("Saved %s, from %d rows: %s", model.name, n_samples, metrics)

    def available(self) -> list[str]:
        """Return the names of the models that can be loaded."""
        return [
            name
            for name in filesystem.list_names(self.spark, self.path)
            if self._folder(name).versions()
        ]

    def metadata(self, name: str) -> dict:
        """Return the metadata of the named model's current version."""
        entry = self._folder(name).latest()
        if entry is None:
            raise ModelNotFoundError(
                f"Model '{name}' is not in {self.path}; train it first"
            )
        return entry

    def load(self, kind: type[SomeModel]) -> SomeModel:
        """Load the current version of the model class ``kind``, using the features it was saved with."""
        metadata = self.metadata(kind.name)
        return kind.using(metadata["features"]).load(self.spark, metadata["location"])

    def upkeep_notes(self, name: str) -> dict:
        """Return a model's latest maintenance state: how far its data was checked, and any pending retraining."""
        return read_report(self.spark, f"{self.path}/{name}/upkeep") or {}

    def record_upkeep(self, name: str, **notes) -> None:
        publish_report(self.spark, f"{self.path}/{name}/upkeep", **notes)

    def listing(self) -> DataFrame:
        """Return one row per saved model, with its primary holdout metric."""
        rows = []
        for name in self.available():
            metadata = self.metadata(name)
            metric = metadata["headline_metric"]
            counts = len(metadata["features"]), metadata["n_samples"]
            rows.append(
                (
                    name,
                    metadata["model_version"],
                    *counts,
                    metric,
                    metadata["metrics"].get(metric),
                )
            )
        return create_literal_df(self.spark, rows, _LISTING_SCHEMA)
