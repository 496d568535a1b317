"""Score documents by their marginal probability under a subword unigram model.

A text is tokenized into words, with ASCII letters lowercased, followed by an end-of-document token. Pieces never cross
word boundaries, so a document's marginal is the product of its words' marginals, and repeated words reuse the result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise.llm.arrays import to_list_array, lengths_to_offsets, slice_batches
from slatewise.llm.documents import map_slices, select_texts, text_or_empty
from slatewise.llm.lattice import Lattice, read_vocabulary
from slatewise.llm.words import Words
from slatewise.workspace import materialize, materialize_measured, use_every_core

# End-of-document sentinel. Real words are never empty, so it cannot collide with one.
_END_TOKEN = b""

# Additive smoothing constant for the word-unigram baseline.
_SMOOTHING = 0.5

_LATTICE_BYTES = 1 << 19
_MAX_FREQUENT_WORD_BYTES = 32


def _count_tokens(batch: pa.RecordBatch) -> dict:
    words, counts = pc.value_counts(Words(batch["text"]).spellings()).flatten()
    return {
        "word": pa.concat_arrays([words, pa.array([_END_TOKEN])]),
        "count": np.append(counts, len(batch)),
    }


def _compute_expected_counts(
    words: DataFrame, lattice: Lattice, log_probabilities: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count over the corpus. Only one value per piece is collected to the driver."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probabilities))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            piece_counts += lattice.expected_uses(
                batch["word"], batch["count"].to_numpy(), log_probabilities
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        words.mapInArrow(aggregate_partition, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(log_probabilities)
    )


@dataclass(frozen=True)
class SubwordModel:
    """Fitted piece probabilities, plus the training word counts (``words``) for a word-unigram baseline."""

    lattice: Lattice
    log_probabilities: np.ndarray
    log_end: float
    words: DataFrame
    n_documents: int
    n_tokens: int
    n_distinct: int

    def _frequent_words(self, limit: int) -> pa.Table:
        """Collect up to ``limit`` of the most frequent short words, with their counts and log marginals."""
        lattice = self.lattice
        log_probabilities = self.log_probabilities
        short_words = self.words.filter(
            F.length("word") <= _MAX_FREQUENT_WORD_BYTES
        ).withColumn("bits", F.length(F.bin("count")))
        histogram = sorted(short_words.groupBy("bits").count().collect(), reverse=True)
        cumulative_counts = np.cumsum([n_words for _, n_words in histogram])
        selected_buckets = [
            bits
            for (bits, _), n_words in zip(histogram, cumulative_counts)
            if n_words <= limit
        ]
        return map_slices(
            short_words.filter(F.col("bits").isin(selected_buckets)),
            lambda batch: {
                "log_marginal": lattice.log_marginals(batch["word"], log_probabilities)
            },
            "word binary, count long, log_marginal double",
            "word",
            _LATTICE_BYTES,
        ).toArrow()

    def _read_texts(self, docs: DataFrame, frequent_words: int) -> DataFrame:
        """Compute the per-document statistics that do not depend on the training counts of ``rare`` words."""
        lattice = self.lattice
        log_probabilities = self.log_probabilities
        frequent = docs.sparkSession.sparkContext.broadcast(
            self._frequent_words(frequent_words).combine_chunks()
        )

        def compute_stats(batch: pa.RecordBatch) -> dict:
            words = Words(batch["text"])
            encoded = pc.dictionary_encode(words.spellings())
            codes = encoded.indices.to_numpy()
            word_stats = frequent.value.take(
                pc.index_in(encoded.dictionary, frequent.value["word"])
            )
            counts = word_stats["count"].fill_null(0).to_numpy()
            is_rare = counts == 0
            marginals = word_stats["log_marginal"].to_numpy().copy()
            marginals[is_rare] = lattice.log_marginals(
                encoded.dictionary.filter(is_rare), log_probabilities
            )

            def sum_by_document(word_values: np.ndarray) -> np.ndarray:
                return np.bincount(words.text_numbers, word_values[codes], len(batch))

            return {
                "n_words": words.counts,
                "log_marginal": sum_by_document(marginals),
                "gain": sum_by_document(np.log10(1 + counts / _SMOOTHING)),
                "rare": to_list_array(
                    encoded.dictionary.take(codes[is_rare[codes]]),
                    lengths_to_offsets(sum_by_document(is_rare)),
                ),
            }

        schema = "doc_id long, n_words long, log_marginal double, gain double, rare array<binary>"
        return map_slices(select_texts(docs), compute_stats, schema)

    def score(self, docs: DataFrame, frequent_words: int = 1 << 19) -> DataFrame:
        """Score every row of ``docs``, including duplicates and rows with null ids. Null text is treated as empty.

        ``score`` is the log10 probability of the text, summed over all its segmentations. ``base_score`` is its log10
        probability under the training token counts with add-0.5 smoothing, where all unseen tokens share a single
        pseudocount. ``n_tokens`` includes the end token, ``n_known`` counts the tokens seen in training, and
        ``train_tokens`` is the total number of training tokens.

        Up to ``frequent_words`` words are broadcast and the rest are joined, so hot keys are never shuffled. This
        setting does not affect the result.
        """
        doc_stats, _ = materialize(
            self._read_texts(docs, frequent_words).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_stats = (
            doc_stats.select("row", F.explode("rare").alias("word"))
            .join(self.words, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(1 + F.col("count") / _SMOOTHING)).alias("rare_gain"),
            )
        )
        unseen_log_prob = math.log10(
            _SMOOTHING / (self.n_tokens + _SMOOTHING * (self.n_distinct + 1))
        )
        end_gain = math.log10(1 + self.n_documents / _SMOOTHING)
        n_tokens = F.col("n_words") + 1
        joined = doc_stats.withColumn("rare", F.size("rare")).join(
            rare_stats, "row", "left"
        )
        return joined.fillna(0, ["rare_known", "rare_gain"]).select(
            "doc_id",
            n_tokens.alias("n_tokens"),
            (
                F.col("n_words")
                - F.col("rare")
                + F.col("rare_known")
                + min(1, self.n_documents)
            ).alias("n_known"),
            F.lit(self.n_tokens).cast("long").alias("train_tokens"),
            (
                n_tokens * unseen_log_prob
                + F.col("gain")
                + F.col("rare_gain")
                + end_gain
            ).alias("base_score"),
            ((F.col("log_marginal") + self.log_end) / math.log(10)).alias("score"),
        )


def fit_subword_model(
    train_docs: DataFrame,
    vocabulary_path: str,
    em_steps: int = 2,
    prior_tokens: float = 10_000,
) -> SubwordModel:
    """Count the words in ``train_docs`` and fit a SentencePiece vocabulary's probabilities to them using EM.

    The set of pieces is fixed. Each of the ``em_steps`` iterations re-estimates their probabilities from expected
    counts over all segmentations, using the vocabulary's scores as a prior worth ``prior_tokens`` observations. With
    zero steps or no training rows, those scores are used unchanged. Duplicate rows are counted every time they occur.
    """
    partial_counts = map_slices(
        train_docs.select(text_or_empty()), _count_tokens, "word binary, count long"
    )
    is_end = F.col("word") == F.lit(_END_TOKEN)
    tokens, totals = materialize_measured(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        n_documents=F.sum(F.when(is_end, F.col("count"))),
        n_tokens=F.sum("count"),
        n_distinct=F.count("*"),
    )
    words, totals = tokens.filter(~is_end), {
        name: total or 0 for name, total in totals.items()
    }

    pieces, prior = read_vocabulary(vocabulary_path)
    lattice = Lattice(pieces)

    def estimate_log_probs(piece_counts: np.ndarray) -> tuple[np.ndarray, float]:
        weights = np.append(
            piece_counts + prior_tokens * prior, totals["n_documents"] + 1
        )
        log_probs = np.log(weights / weights.sum())
        return log_probs[:-1], float(log_probs[-1])

    log_probabilities, log_end = estimate_log_probs(totals["n_tokens"] * prior)
    for _ in range(em_steps):
        log_probabilities, log_end = estimate_log_probs(
            _compute_expected_counts(use_every_core(words), lattice, log_probabilities)
        )
    return SubwordModel(lattice, log_probabilities, log_end, words, **totals)
