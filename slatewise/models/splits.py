"""Holdout and fold assignment. Both hash the row key, so they are deterministic across reruns and row orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.hashing import uniform
from slatewise.models.base import SEED
from slatewise.operators.ordered import add_row_index


def is_holdout(key: str, fraction: float = 0.2, seed: int = SEED) -> Column:
    """Return a boolean column that is true for a pseudo-random ``fraction`` of the keys."""
    return uniform(seed, key) < fraction


def with_folds(
    df: DataFrame, key: str, n_folds: int, strata: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add a stratified ``fold`` column by ordering each stratum pseudo-randomly and assigning rows round-robin."""
    hashed = df.withColumn("_draw", F.xxhash64(F.lit("fold"), F.lit(seed), key))
    indexed = add_row_index(hashed, [], [*strata, "_draw", key], "fold")
    return indexed.withColumn("fold", (F.col("fold") % n_folds).cast("int")).drop(
        "_draw"
    )
