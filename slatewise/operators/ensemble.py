"""Weighted ensembles of model predictions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from slatewise.functions.numeric import all_of, sum_of


def _normalize_weights(n_members: int, weights: Sequence[float] | None) -> list[float]:
    weights = [1.0] * n_members if weights is None else weights
    if not n_members:
        raise ValueError("An ensemble needs at least one model")
    if len(weights) != n_members:
        raise ValueError(f"{len(weights)} weights were given for {n_members} models")
    if sum(weights) == 0:
        raise ValueError("The weights must not add up to zero")
    return [weight / sum(weights) for weight in weights]


def blend(members: Sequence[Column], weights: Sequence[float] | None = None) -> Column:
    """Return the weighted mean of point predictions. Weights are equal by default and normalized to sum to 1."""
    return sum_of(
        member * weight
        for member, weight in zip(members, _normalize_weights(len(members), weights))
    )


def blend_probabilities(
    members: Sequence[Column], weights: Sequence[float] | None = None
) -> Column:
    """Return the element-wise weighted mean of class probability arrays, or null if their lengths differ."""
    norm_weights = _normalize_weights(len(members), weights)
    blended = F.transform(
        members[0],
        lambda _, index: blend(
            [F.get(member, index) for member in members], norm_weights
        ),
    )
    return F.when(
        all_of(F.size(member) == F.size(members[0]) for member in members), blended
    )


def predict_ensemble(
    df: DataFrame,
    models: Sequence[Callable[[DataFrame], DataFrame]],
    output_col: str,
    weights: Sequence[float] | None = None,
) -> DataFrame:
    """Apply each model and blend the predictions. Each must add ``output_col``, a number or a probability array."""
    input_cols, members = df.columns, []
    for index, predict in enumerate(models):
        df = predict(df).select(
            *input_cols, *members, F.col(output_col).alias(f"_member_{index}")
        )
        members.append(f"_member_{index}")
    blend_fn = (
        blend_probabilities
        if members and isinstance(df.schema[members[0]].dataType, ArrayType)
        else blend
    )
    return df.withColumn(output_col, blend_fn(list(map(F.col, members)), weights)).drop(
        *members
    )


def get_latest_member_predictions(
    log: DataFrame, keys: Sequence[str], value_col: str, models: Sequence[str]
) -> DataFrame:
    """Collect each model's latest logged ``value_col`` per key into ``members``, for keys scored by every model."""
    _normalize_weights(len(models), None)
    order_key = F.struct("scored_at", "prediction_id")
    latest = [
        F.max_by(value_col, F.when(F.col("model") == model, order_key))
        for model in models
    ]
    predictions = log.filter(
        F.col("model").isin(*models) & F.col(value_col).isNotNull()
    )
    return (
        predictions.groupBy(*keys)
        .agg(F.array(*latest).alias("members"))
        .filter(F.forall("members", F.isnotnull))
    )
