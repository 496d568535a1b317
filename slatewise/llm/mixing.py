"""Mix sources to target weights by upsampling and downsampling their documents.

The plan is kept as a DataFrame with one row per source, so it scales to any number of sources. A null source is
treated like any other source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.hashing import uniform
from slatewise.llm.documents import wrap_in_struct, text_or_empty
from slatewise.llm.words import word_count
from slatewise.operators.keyed import broadcast_if_few, lookup
from slatewise.operators.ordered import add_cumulative_sums, add_row_index
from slatewise.workspace import materialize, materialize_measured


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum ``size`` per ``source`` into ``source_size``. ``size`` defaults to the word count, and nulls count as 0."""
    size = F.coalesce(word_count() if size is None else size, F.lit(0))
    return materialize(docs.groupBy("source").agg(F.sum(size).alias("source_size")))[0]


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a ``weight`` column by assigning ``weights`` round-robin to sources sorted by code point, nulls last."""
    ranked = add_row_index(
        sources.withColumn("is_null", F.isnull("source")),
        [],
        ["is_null", "source"],
        "position",
    )
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("position") % len(weights)).cast("int")
    )
    return ranked.select("source", "source_size", weight.alias("weight"))


def plan_mix(
    sources: DataFrame, budget: float = 1.5, max_rate: float = 2.0
) -> DataFrame:
    """Compute each source's target size and sampling rate from its ``source_size`` and ``weight``.

    A total of ``budget`` times the combined source size is allocated by weight. Each target is capped at ``max_rate``
    times its source's size, and the excess is redistributed among the other sources as often as needed. A source that
    is empty or has no positive weight gets rate 0. Returns ``source``, ``source_size``, ``target`` and ``rate``.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, F.col("source_size") * float(max_rate)).otherwise(0.0)
    capped = sources.select(
        "source", "source_size", weight.alias("weight"), cap.alias("cap")
    )
    # Water-filling: sources saturate in order of cap / weight. Assuming that only the preceding sources are capped
    # gives a lower bound on the target per unit weight, and the bound is exact for the first uncapped source.
    with_thresholds = capped.withColumn("full_at", F.try_divide("cap", "weight"))
    cumulative = add_cumulative_sums(
        with_thresholds, [], ["full_at", "source"], ["source_size", "weight", "cap"]
    )
    remaining_budget = budget * F.col("source_size_total") - (
        F.col("cap_so_far") - F.col("cap")
    )
    level = F.try_divide(
        remaining_budget,
        F.col("weight_total") - F.col("weight_so_far") + F.col("weight"),
    )
    materialized, metrics = materialize_measured(cumulative, level=F.max(level))
    target = F.least("cap", F.col("weight") * (metrics["level"] or 0.0))
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return materialized.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def document_sampling_value(seed: int = 0) -> Column:
    """Hash the id, or the text if the id is null, to a value in [0, 1). Rows with the same id get the same value."""
    return uniform(
        seed, F.col("doc_id").cast("long"), F.when(F.isnull("doc_id"), text_or_empty())
    )


def with_copy_counts(
    docs: DataFrame, plan: DataFrame, sampling_value: Column
) -> DataFrame:
    """Return each document as a ``row`` struct, joined with its source's plan and its number of ``copies``.

    ``copies`` is the integer part of the rate, plus one if ``sampling_value`` is below the fractional part. Sources
    missing from the plan get zero copies.
    """
    joined = lookup(
        wrap_in_struct(docs, source=F.col("source"), draw=sampling_value),
        broadcast_if_few(plan, plan.count()),
        ["source"],
    )
    copies = F.floor("rate") + (F.col("draw") < F.col("rate") % 1).cast("long")
    return joined.withColumn("copies", F.coalesce(copies, F.lit(0))).drop("draw")


def mix_documents(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row of ``docs`` unchanged, as many times as ``with_copy_counts`` assigns. Output is deterministic."""
    with_copies = with_copy_counts(docs, plan, document_sampling_value(seed))
    return with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
