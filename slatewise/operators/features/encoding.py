"""Categorical encoding: one-hot for low-cardinality columns and label encoding for high-cardinality columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions.text import named
from slatewise.operators.frames import unpivot_columns, text_columns
from slatewise.operators.keyed import lookup, top_per_key
from slatewise.operators.ordered import add_row_index
from slatewise.sources.versions import VersionedFolder, read_version
from slatewise.workspace import materialize

# Placeholder label that gives nulls their own code.
NULL_LABEL = "nan"


@dataclass(frozen=True)
class CategoryEncoder:
    """A fitted categorical encoder.

    ``levels`` holds the sorted categories of each one-hot encoded column. ``coded`` lists the label-encoded columns,
    and ``codes`` is their value-to-code lookup table.
    """

    levels: dict[str, list[str]]
    coded: list[str]
    codes: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] | None = None, max_levels: int = 10
    ) -> Self:
        """Fit one-hot encoding for columns with up to ``max_levels`` values, and sorted label encoding for the rest."""
        columns = text_columns(df) if columns is None else columns
        distinct_values, _ = materialize(
            unpivot_columns(df, columns, as_type="string").distinct()
        )
        top_values = top_per_key(
            distinct_values.dropna(),
            ["column_name"],
            ["value"],
            max_levels + 1,
            "place",
        )
        categories = dict(
            top_values.groupBy("column_name")
            .agg(F.sort_array(F.collect_list("value")))
            .collect()
        )
        levels = {
            name: categories.get(name, [])
            for name in columns
            if len(categories.get(name, [])) <= max_levels
        }
        label_columns = [name for name in columns if name not in levels]
        labels = (
            distinct_values.filter(F.col("column_name").isin(label_columns))
            .fillna(NULL_LABEL)
            .distinct()
        )
        return cls(
            levels,
            label_columns,
            add_row_index(labels, ["column_name"], ["value"], "code"),
        )

    def indicators(self, column: str) -> dict[str, str]:
        """Map each level to its indicator column name, dropping the first (reference) level, encoded as all false.

        Spark column names are case-insensitive, so if two levels differ only in case, the later gets a ``_`` suffix.
        """
        names: dict[str, str] = {}
        for level in self.levels[column][1:]:
            name = f"{column}_{level}"
            while name.lower() in map(str.lower, names.values()):
                name += "_"
            names[level] = name
        return names

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their encodings. Unseen values get all-false indicators or a null code."""
        retained_columns = [name for name in df.columns if name not in self.levels]
        for name in self.coded:
            codes = (
                self.codes.filter(F.col("column_name") == name)
                .select("value", "code")
                .toDF("_label", name)
            )
            labelled_df = df.withColumn(
                "_label", F.coalesce(named(name).cast("string"), F.lit(NULL_LABEL))
            )
            df = lookup(labelled_df.drop(name), codes, ["_label"])
        indicators = [
            named(name).cast("string").eqNullSafe(level).alias(indicator)
            for name in self.levels
            for level, indicator in self.indicators(name).items()
        ]
        return df.select(*map(named, retained_columns), *indicators)

    def save(self, path: str) -> None:
        def write_version(version_path: str) -> dict:
            self.codes.write.parquet(version_path)
            return {
                "levels": self.levels,
                "coded": self.coded,
                "schema": self.codes.schema.jsonValue(),
            }

        VersionedFolder(self.codes.sparkSession, path).add(write_version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        metadata = VersionedFolder(spark, path).latest()
        if metadata is None:
            raise FileNotFoundError(f"There is no encoder at {path}")
        return cls(metadata["levels"], metadata["coded"], read_version(spark, metadata))
