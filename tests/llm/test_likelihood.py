import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slatewise.llm import queries
from slatewise.llm.lattice import Lattice, read_vocabulary
from slatewise.llm.likelihood import fit_subword_model
from slatewise.llm.tokenizing import get_vocabulary_path
from tests.llm.corpus import make_edge_case_documents, words_of
from tests.support import assert_same_rows

VOCABULARY = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" abab"]
LOG_PROBS = np.log([0.1, 0.2, 0.15, 0.1, 0.2, 0.1, 0.1, 0.05])


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(VOCABULARY):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def reference_forward_algorithm(text, piece_log_probs):
    """Compute the log marginal likelihood in one forward pass over the whole text rather than word by word."""
    log_alphas = [0.0]
    for end in range(1, len(text) + 1):
        starts = [
            start
            for start in range(max(0, end - 48), end)
            if text[start:end] in piece_log_probs
        ]
        log_alphas.append(
            np.logaddexp.reduce(
                [
                    log_alphas[start] + piece_log_probs[text[start:end]]
                    for start in starts
                ]
            )
        )
    return log_alphas[-1]


def test_lattice_marginalizes_over_all_segmentations():
    words = [b"a", b"abab", b"baba", b"bb", b"ababaab"]
    counts = np.array([1, 2, 3, 4, 5])
    marginals = []
    expected_counts = np.zeros(len(VOCABULARY))
    for word, count in zip(words, counts):
        weights = {
            tuple(path): math.exp(LOG_PROBS[path].sum())
            for path in enumerate_segmentations(b" " + word)
        }
        marginals.append(math.log(sum(weights.values())))
        for path, weight in weights.items():
            np.add.at(
                expected_counts, list(path), count * weight / sum(weights.values())
            )
    assert Lattice(VOCABULARY).log_marginals(
        pa.array(words), LOG_PROBS
    ) == pytest.approx(marginals)
    assert Lattice(VOCABULARY).expected_uses(
        pa.array(words), counts, LOG_PROBS
    ) == pytest.approx(expected_counts)


def test_edge_case_scores_match_brute_force(documents):
    rows = make_edge_case_documents()
    vocab_path = get_vocabulary_path(queries.PIECES)
    train_rows = rows[30:-2]
    model = fit_subword_model(documents(train_rows), vocab_path, em_steps=1)
    assert np.exp(model.log_probabilities).sum() + math.exp(
        model.log_end
    ) == pytest.approx(1)

    counts = Counter(
        token for _, text, _ in train_rows for token in [*words_of(text), None]
    )
    piece_log_probs = dict(zip(read_vocabulary(vocab_path)[0], model.log_probabilities))
    expected = []
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, _ in rows:
        train_counts = [counts[token] for token in [*words_of(text), None]]
        baseline = sum(
            math.log10((count + 0.5) / denominator) for count in train_counts
        )
        score = (
            reference_forward_algorithm(
                "".join(f" {word}" for word in words_of(text)).encode(), piece_log_probs
            )
            + model.log_end
        )
        expected.append(
            (
                doc_id,
                len(train_counts),
                sum(map(bool, train_counts)),
                counts.total(),
                baseline,
                score / math.log(10),
            )
        )
    assert_same_rows(model.score(documents(rows), frequent_words=100), expected)


def test_empty_training_set_falls_back_to_vocabulary_scores(documents):
    model = fit_subword_model(
        documents([]), get_vocabulary_path(queries.PIECES), em_steps=1
    )
    english, noise = sorted(
        model.score(
            documents([(0, "the house", None), (1, "xqz hsuoe", None)])
        ).collect()
    )
    assert english[1:5] == (3, 0, 0, 0.0) and noise.score < english.score < 0
    assert model.score(documents([])).count() == 0


def test_training_improves_held_out_likelihood(spark, tiny_dir):
    trained_scores = queries.document_likelihoods(spark, tiny_dir).toPandas()
    assert trained_scores.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % 5 == 1 for n in trained_scores.doc_id
    ]
    docs = queries.read(spark, tiny_dir, "documents")
    held_out = trained_scores[trained_scores.held_out]
    is_held_out = F.col("doc_id").isin(held_out.doc_id.tolist())
    baseline_model = fit_subword_model(
        docs.where(~is_held_out), get_vocabulary_path(queries.PIECES), em_steps=0
    )
    assert (
        held_out.score.sum()
        > 0.8 * baseline_model.score(docs.where(is_held_out)).toPandas().score.sum()
    )
