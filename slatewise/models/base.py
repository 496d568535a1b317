"""The model interface used by training, the registry and scoring."""

import inspect
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from slatewise.operators.cleaning import drop_incomplete_rows
from slatewise.operators.frames import present, require_columns
from slatewise.operators.keyed import spread_evenly

SEED = 42
NUM_TREES = 200


class Model(ABC):
    """Base class for fitted models. Class attributes describe the training data; instances score rows."""

    name: ClassVar[str]
    version: ClassVar[str] = "1.0.0"
    table: ClassVar[str]
    key: ClassVar[str]
    features: ClassVar[tuple[str, ...]]
    label: ClassVar[str | None] = None

    # The primary holdout metric and the cross-validation metric, if any.
    headline_metric: ClassVar[str | None] = None
    fold_metric: ClassVar[str | None] = None

    @classmethod
    def using(cls, features: Sequence[str], **description: str) -> type[Self]:
        """Return this model class restricted to ``features``, optionally overriding ``name``, ``table`` or ``key``."""
        if not features or not set(features) <= set(cls.features):
            raise ValueError(
                f"{cls.name} needs one or more of the features {', '.join(cls.features)}, and no others"
            )
        selected = tuple(name for name in cls.features if name in features)
        if selected == cls.features and not description:
            return cls
        return type(cls.__name__, (cls,), description | {"features": selected})

    @classmethod
    def for_table(cls, table: DataFrame, /, **description: str) -> type[Self]:
        """Return this model class restricted to the features present in ``table``."""
        return cls.using(present(table, cls.features), **description)

    @classmethod
    def full_settings(cls, **overrides) -> dict:
        """Return the default hyperparameters of ``fit`` merged with ``overrides``."""
        _, *parameters = inspect.signature(cls.fit).parameters.values()
        return {
            parameter.name: parameter.default for parameter in parameters
        } | overrides

    @classmethod
    def usable_rows(cls, table: DataFrame) -> DataFrame:
        """Select the key, feature and label columns of the rows that are valid for training."""
        columns = [cls.key, *cls.features, *([cls.label] if cls.label else [])]
        require_columns(table, columns)
        return drop_incomplete_rows(table, columns).select(*columns)

    @classmethod
    @abstractmethod
    def fit(cls, rows: DataFrame, **settings) -> Self:
        """Train on the output of ``usable_rows``."""

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Add prediction columns to a batch or streaming DataFrame that has all the model's features."""

    @classmethod
    def evaluate(cls, scored: DataFrame) -> dict[str, float | None]:
        """Compute evaluation metrics from scored rows that include the label."""
        return {}

    def importances(self) -> dict[str, float]:
        """Return normalised impurity-based feature importances, for models that support them."""
        return {}

    @abstractmethod
    def save(self, path: str) -> None:
        """Save the model to a directory that does not exist yet."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``features`` vector column that MLlib expects."""
    require_columns(df, features)
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def repartition_for_training(
    rows: DataFrame, keys: Sequence[str], min_rows_per_task: int = 25_000
) -> DataFrame:
    """Repartition so that training is independent of row order and cluster size. Raise if ``rows`` is empty."""
    n_rows = rows.count()
    if not n_rows:
        raise ValueError("There are no usable rows to train on")
    return spread_evenly(rows, n_rows, keys, min_rows_per_task)


def collect_metrics(metrics_df: DataFrame, *names: str) -> dict[str, float | None]:
    """Collect the named columns of a single-row DataFrame into a dict. Values are None if it is empty."""
    row = metrics_df.first()
    return {name: row[name] if row else None for name in names}
