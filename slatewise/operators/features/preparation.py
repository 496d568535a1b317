"""Preprocessing that converts a raw table into ID columns and scaled numeric features."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.functions.numeric import ZERO_TOLERANCE
from slatewise.functions.text import named
from slatewise.operators.cleaning import clean
from slatewise.operators.features.encoding import CategoryEncoder
from slatewise.operators.features.generic import (
    add_datetime_parts,
    add_ratios,
    add_zscores_and_percentile_ranks,
)
from slatewise.operators.features.scaling import Scaler
from slatewise.operators.frames import (
    datetime_columns,
    create_literal_df,
    unpivot_columns,
    measure_columns,
)
from slatewise.workspace import materialize, reusable


@dataclass(frozen=True)
class PreparedFeatures:
    """A materialized ``table`` of unscaled numeric features, with its fitted encoder and scaler."""

    table: DataFrame
    n_rows: int
    encoder: CategoryEncoder
    scaler: Scaler

    def scaled(self) -> DataFrame:
        """Return the wide table with every feature standardized to zero mean and unit variance."""
        return self.scaler.transform(self.table)

    def cells(self, key_col: str) -> DataFrame:
        """Return the features in long format: ``key_col``, ``feature``, ``raw_value`` and ``scaled_value``.

        Scaled values within ``ZERO_TOLERANCE`` of zero are treated as floating-point noise and set to 0.
        """
        # An indicator column may have been renamed to avoid a case-insensitive name collision.
        feature_names = {
            column: f"{name}_{level}"
            for name in self.encoder.levels
            for level, column in self.encoder.indicators(name).items()
        }
        rows = [
            (name, feature_names.get(name, name), m.mean, m.population_std)
            for name, m in self.scaler.moments.items()
        ]
        schema = "column_name string, feature string, mean double, deviation double"
        moments_df = F.broadcast(
            create_literal_df(self.table.sparkSession, rows, schema)
        )
        value = F.col("value")
        zscore = F.when(
            F.col("deviation") >= ZERO_TOLERANCE,
            (value - F.col("mean")) / F.col("deviation"),
        )
        scaled_value = F.when(F.abs(zscore) >= ZERO_TOLERANCE, zscore).when(
            value.isNotNull(), 0.0
        )
        long_df = unpivot_columns(
            self.table, list(self.scaler.moments), keep=[key_col]
        ).join(moments_df, "column_name")
        return long_df.select(
            key_col,
            "feature",
            value.alias("raw_value"),
            scaled_value.alias("scaled_value"),
        )


def prepare_features(raw_df: DataFrame, max_columns: int = 5) -> PreparedFeatures:
    """Clean a table, derive features, encode its categorical columns and fit a scaler.

    Columns are selected by type. Features are derived from the datetime columns and the first ``max_columns``
    measures. ID columns are passed through, and the original datetime columns are dropped.
    """
    cleaned_df = reusable(clean(raw_df, retype=False).table)
    measure_cols = measure_columns(cleaned_df)[:max_columns]
    derived_df = add_zscores_and_percentile_ranks(
        add_ratios(add_datetime_parts(cleaned_df), measure_cols), measure_cols
    )
    encoder = CategoryEncoder.fit(cleaned_df)
    encoded_df = encoder.transform(derived_df).drop(*datetime_columns(cleaned_df))
    boolean_casts = {
        name: named(name).cast("int")
        for name, dtype in encoded_df.dtypes
        if dtype == "boolean"
    }
    features_df, n_rows = materialize(encoded_df.withColumns(boolean_casts))
    return PreparedFeatures(
        features_df,
        n_rows,
        encoder,
        Scaler.fit(features_df, measure_columns(features_df)),
    )
