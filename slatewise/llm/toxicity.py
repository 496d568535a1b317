"""Toxicity scoring with a classifier chain (Read et al., 2011): one linear model per category, fed earlier predictions.

Training a later model on the earlier models' in-sample predictions would leak labels and overweight those predictions.
To avoid this, the labelled rows are split into folds, every earlier model is also refitted (including term selection)
with each fold held out, and later models are trained on the out-of-fold predictions.

Features are *term* frequencies. Terms are lower-cased words and their byte prefixes, which approximate stemming.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.functions.text import named
from slatewise.llm.arrays import to_list_array, lengths_to_offsets, slice_batches
from slatewise.llm.documents import map_slices, select_texts, text_or_empty
from slatewise.llm.scratch import keeps_only_its_result
from slatewise.llm.words import Words, byte_class
from slatewise.workspace import map_concurrently, materialize, scratch_scope

_SEPARATORS = ~byte_class([*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)])
_STEM_BYTES = (4, 5, 6, 7)

# Term frequency is measured in occurrences per this many words, capped at 1.
_RATE_WORDS = 50

# Minimum G statistic for a candidate term: the critical value at p = 0.01.
_MIN_G_STATISTIC = 6.63

_MAX_NEWTON_STEPS = 50

# Number of rows that a Newton step holds in double precision at a time.
_BLOCK_ROWS = 1_024

# Sentinel held-out fold for the final models. It matches no row, so they train on every fold.
_NO_FOLD = -1


class _TermIndex:
    """Term hashes for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        self.n_texts = len(texts)
        self._words = Words(pc.utf8_lower(texts), _SEPARATORS)
        encoded = pc.dictionary_encode(self._words.spellings())
        vocab = Words(encoded.dictionary.view(pa.string()))
        self._codes = encoded.indices.to_numpy()
        stems = [
            np.where(vocab.lengths >= size, ~vocab.hashes(size), 0)
            for size in _STEM_BYTES
        ]
        # One row for whole words and one per prefix length, with 0 where a word is shorter than the prefix.
        self._terms = np.stack([vocab.hashes(), *stems]).view(np.int64)

    def present(self) -> pa.Array:
        """Return the distinct terms of each text."""
        terms, term_ids = np.unique(self._terms, return_inverse=True)
        pairs = np.sort(
            (self._words.text_numbers * len(terms) + term_ids[:, self._codes]).ravel()
        )
        text_ids, term_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(terms)
        )
        valid = terms[term_ids] != 0
        return to_list_array(
            terms[term_ids[valid]],
            lengths_to_offsets(np.bincount(text_ids[valid], minlength=self.n_texts)),
        )

    def rates(self, lexicon: np.ndarray) -> np.ndarray:
        """Return the term frequency matrix, with one row per text and one column per ``lexicon`` term."""
        counts = np.zeros((self.n_texts, len(lexicon)))
        for columns in (
            pd.Index(lexicon)
            .get_indexer(self._terms.ravel())
            .reshape(self._terms.shape)
        ):
            matches = np.flatnonzero((columns >= 0)[self._codes])
            np.add.at(
                counts,
                (self._words.text_numbers[matches], columns[self._codes[matches]]),
                1,
            )
        return np.minimum(
            counts * _RATE_WORDS / np.maximum(self._words.counts, 1)[:, None], 1
        )


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category. ``weights`` cover the ``lexicon`` terms, then the earlier categories."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float


def _predict(models: Sequence[CategoryModel], term_index: _TermIndex) -> np.ndarray:
    """Predict each category's probability in chain order, using the earlier predictions as features."""
    probabilities = np.zeros((term_index.n_texts, 0))
    for model in models:
        margin = (
            np.hstack([term_index.rates(model.lexicon), probabilities]) @ model.weights
            + model.bias
        )
        probabilities = np.column_stack(
            [probabilities, np.exp(-np.logaddexp(0, -margin))]
        )
    return probabilities


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted classifier chain. Texts that are null or contain no known term get the baseline probabilities."""

    categories: Sequence[str]
    links: Sequence[CategoryModel]

    def _probabilities(self) -> Column:
        @F.arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})], "text")
            flat = np.concatenate(
                [
                    [],
                    *[
                        _predict(self.links, _TermIndex(batch["text"])).ravel()
                        for batch in batches
                    ],
                ]
            )
            return to_list_array(flat, len(self.links) * np.arange(len(texts) + 1))

        return predict(F.make_valid_utf8(text_or_empty()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``<category>_probability`` for every row, including duplicates and null ids."""
        scored = docs.select("doc_id", self._probabilities().alias("all"))
        probability_cols = [
            F.col("all")[i].alias(f"{name}_probability")
            for i, name in enumerate(self.categories)
        ]
        return scored.select("doc_id", *probability_cols)

    def drop_flagged(
        self, docs: DataFrame, categories: Sequence[str], threshold: float = 0.5
    ) -> DataFrame:
        """Keep only the rows whose probability is below ``threshold`` for all of ``categories``. Adds no columns."""
        indices = [self.categories.index(name) for name in categories]
        flags = F.filter(
            self._probabilities(),
            lambda probability, i: i.isin(indices) & (probability >= threshold),
        )
        return docs.where(F.size(flags) == 0)


@keeps_only_its_result
def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    limit: int,
    folds: int,
) -> DataFrame:
    """Return ``text``, ``labels`` and ``fold`` for at most ``limit`` documents. Identical texts share a fold."""
    flags = F.array(
        *[F.max((named(name).cast("double") >= 0.5).cast("int")) for name in categories]
    ).alias("labels")
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(flags)
        .where(F.isnotnull("doc_id") & F.exists("labels", F.isnotnull))
    )
    matched = doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    selected = F.broadcast(matched.orderBy(F.xxhash64("doc_id")).limit(limit))
    sample = (
        select_texts(docs)
        .join(selected, "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.max("text").alias("text"))
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(folds)).cast("int").alias("fold")
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    return sample.select(
        F.make_valid_utf8("text").alias("text"), "labels", fold
    ).repartition(n_partitions)


def _g_statistic(doc_freqs: list[Column], class_sizes: list[int]) -> Column:
    """Compute a term's G statistic from [negative, positive] counts. Null unless it is more common in positives."""
    n_with_term = sum(doc_freqs)
    n_docs = sum(class_sizes)

    def cell_term(observed: Column, marginal: Column, class_size: int) -> Column:
        return F.when(
            observed > 0,
            2 * observed * F.log(observed * (n_docs / class_size) / marginal),
        ).otherwise(0.0)

    summands = [
        cell_term(k, n_with_term, n) + cell_term(n - k, n_docs - n_with_term, n)
        for k, n in zip(doc_freqs, class_sizes)
    ]
    return F.when(doc_freqs[1] * n_docs > n_with_term * class_sizes[1], sum(summands))


def _select_lexicons(
    sample: DataFrame, fits: list[tuple[int, int]], max_terms: int
) -> tuple[dict, dict]:
    """Return the [negative, positive] class sizes and the top terms for each (category, held-out fold) in ``fits``."""

    def count_by_class(category: int, fold: int) -> list[Column]:
        return [
            F.count_if((F.col("labels")[category] == label) & (F.col("fold") != fold))
            for label in (0, 1)
        ]

    count_exprs = [
        F.array(*count_by_class(*fit)).alias(f"fit_{fit_idx}")
        for fit_idx, fit in enumerate(fits)
    ]
    class_sizes = dict(zip(fits, sample.agg(*count_exprs).first()))

    def score_term(fit_idx: int) -> Column:
        doc_freqs = [F.col(f"fit_{fit_idx}")[label] for label in (0, 1)]
        totals = class_sizes[fits[fit_idx]]
        return _g_statistic(doc_freqs, totals) if min(totals) else F.lit(0.0)

    schema = "labels array<int>, fold int, terms array<long>"
    doc_terms = map_slices(
        sample, lambda batch: {"terms": _TermIndex(batch["text"]).present()}, schema
    )
    term_counts = (
        doc_terms.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(*count_exprs)
    )
    scores = term_counts.select(
        "term",
        F.posexplode(F.array(*map(score_term, range(len(fits))))).alias(
            "fit", "evidence"
        ),
    )
    significant, _ = materialize(scores.where(F.col("evidence") >= _MIN_G_STATISTIC))

    def get_top_terms(fit_idx: int) -> np.ndarray:
        top_rows = (
            significant.where(F.col("fit") == fit_idx)
            .orderBy(F.desc("evidence"), "term")
            .take(max_terms)
        )
        return np.array(sorted(row.term for row in top_rows), np.int64)

    return class_sizes, dict(
        zip(
            fits, map_concurrently(sample.sparkSession, get_top_terms, range(len(fits)))
        )
    )


def _build_training_features(
    batch: pa.RecordBatch,
    lexicon: np.ndarray,
    chains: Sequence[Sequence[CategoryModel]],
) -> dict:
    """Build each row's features: term frequencies, then out-of-fold probabilities for the earlier categories."""
    term_index = _TermIndex(batch["text"])
    predictions = np.stack([_predict(models, term_index) for models in chains])
    inputs = np.hstack(
        [
            term_index.rates(lexicon),
            predictions[batch["fold"].to_numpy(), np.arange(len(batch))],
        ]
    )
    return {
        "inputs": to_list_array(
            inputs.ravel().astype(np.float32),
            inputs.shape[1] * np.arange(len(batch) + 1),
        )
    }


def _build_signed_features(block: pa.RecordBatch) -> np.ndarray:
    """Append a bias column of ones to ``inputs`` and negate the rows whose ``label`` is 0."""
    inputs = block["inputs"].flatten().to_numpy().reshape(len(block), -1)
    signs = (2 * block["label"].to_numpy()[:, None] - 1).astype(inputs.dtype)
    return np.hstack([inputs * signs, signs])


def _fit_logistic_regression(table: pa.Table, ridge: float) -> np.ndarray:
    """Minimise the L2-regularised log loss with damped Newton steps. Return the ``inputs`` weights, then the bias."""
    blocks = [
        _build_signed_features(block)
        for block in table.to_batches(_BLOCK_ROWS)
        if len(block)
    ]
    weights = np.zeros(blocks[0].shape[1])
    penalty = np.append(np.full(len(weights) - 1, ridge), 1e-9)

    def loss(candidate: np.ndarray) -> float:
        return (
            sum(np.logaddexp(0, -(signed @ candidate)).sum() for signed in blocks)
            + penalty @ candidate**2 / 2
        )

    for _ in range(_MAX_NEWTON_STEPS):
        hessian = np.diag(penalty)
        neg_gradient = -penalty * weights
        for signed in blocks:
            error_prob = np.exp(-np.logaddexp(0, signed @ weights))
            scaled = signed * np.sqrt(error_prob * (1 - error_prob))[:, None]
            hessian += scaled.T @ scaled
            neg_gradient += error_prob @ signed
        step = np.linalg.solve(hessian, neg_gradient)
        if step @ neg_gradient < 1e-6:
            break
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    return weights


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_labelled: int = 20_000,
    folds: int = 3,
    lexicon_size: int = 512,
    ridge: float = 0.05,
) -> ClassifierChain:
    """Fit one logistic model per category, in order. ``categories`` are columns of ``labels``; >= 0.5 is positive.

    At most ``max_labelled`` labelled documents are sampled by a hash of ``doc_id``. A null label excludes a document
    from that category only, and a document with several labels is positive if any of them is. A category that lacks
    either class predicts 0, or 1 if all its rows are positive. Each model uses up to ``lexicon_size`` terms. ``ridge``
    is the L2 regularisation strength: it multiplies half the squared weights and is relative to the summed row losses.
    """
    if folds < 2 or not categories:
        raise ValueError("A chain needs a category and at least two folds")
    spark = docs.sparkSession
    last_category = len(categories) - 1
    holdouts = [
        [_NO_FOLD, *(range(folds) if category < last_category else [])]
        for category in range(len(categories))
    ]
    chains: dict[int, list[CategoryModel]] = {
        fold: [] for fold in (_NO_FOLD, *range(folds))
    }

    # The feature matrix is at most about ``max_labelled`` by ``lexicon_size``. A single task solves that in seconds,
    # whereas a distributed solver would spend far longer launching a job for each iteration.
    def solve(table: pa.Table) -> pa.Table:
        return pa.table({"weights": [_fit_logistic_regression(table, ridge)]})

    def fit_category(category: int, fold: int) -> CategoryModel:
        lexicon, (negatives, positives) = (
            lexicons[category, fold],
            class_sizes[category, fold],
        )
        if not (negatives and positives and len(lexicon) + category):
            log_odds = (
                np.log(positives / negatives)
                if negatives and positives
                else np.inf if positives else -np.inf
            )
            return CategoryModel(lexicon, np.zeros(len(lexicon) + category), log_odds)
        train_df = sample.select(
            "text", "fold", F.col("labels")[category].alias("label")
        )
        train_df = train_df.where(F.isnotnull("label") & (F.col("fold") != fold))
        featurize = partial(
            _build_training_features,
            lexicon=lexicon,
            chains=[chains[i] for i in range(folds)],
        )
        features_df = map_slices(train_df, featurize, "label int, inputs array<float>")
        ((weights,),) = (
            features_df.groupBy().applyInArrow(solve, "weights array<double>").collect()
        )
        return CategoryModel(lexicon, np.array(weights[:-1]), weights[-1])

    with scratch_scope(spark):
        sample = _sample_labelled_docs(docs, labels, categories, max_labelled, folds)
        fits = [
            (category, fold)
            for category, fold_ids in enumerate(holdouts)
            for fold in fold_ids
        ]
        class_sizes, lexicons = _select_lexicons(sample, fits, lexicon_size)
        for category, fold_ids in enumerate(holdouts):
            for fold, model in zip(
                fold_ids,
                map_concurrently(spark, partial(fit_category, category), fold_ids),
            ):
                chains[fold].append(model)
    return ClassifierChain(tuple(categories), tuple(chains[_NO_FOLD]))
