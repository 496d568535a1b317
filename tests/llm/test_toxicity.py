"""Toxicity classifier tests. The generated texts, including the words labelled as insults or threats, are nonsense."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa

from slatewise.llm import queries, toxicity
from slatewise.llm.toxicity import CategoryModel, fit_classifier_chain
from tests.llm.corpus import (
    COLLIDING_COLUMN_VALUES,
    generate_random_words,
    make_edge_case_documents,
)
from tests.support import assert_same_rows


def test_classifier_chain_classifies_unlabelled_and_edge_case_rows(documents, table):
    rng, rows, labels = random.Random(2), [], []
    for n in range(1_000, 1_900):
        insult, threat = rng.random() < 0.15, rng.random() < 0.15
        words = generate_random_words(rng, rng.randint(20, 120))
        words += [f"Blorf{rng.randrange(999)}!" for _ in range(3 * insult)] + [
            "zzap"
        ] * 3 * threat
        rows.append((n, " ".join(rng.sample(words, len(words))), None))
        labels.append((n, insult, threat, insult or threat))
    train_labels = [
        *labels[:600],
        labels[0],
        (None, True, True, True),
        (5, True, True, True),
        (1_700, None, None, None),
    ]
    categories = ["insult", "threat", "toxic"]
    schema = "doc_id long, insult boolean, threat boolean, toxic boolean"
    chain = fit_classifier_chain(
        documents(rows),
        table(schema, train_labels),
        categories,
        max_labelled=500,
        folds=2,
    )
    assert (chain.links[2].weights[-2:] > 1).all()

    predictions = [
        (n, *(p >= 0.5 for p in probabilities))
        for n, *probabilities in chain.score(documents(rows[600:])).collect()
    ]
    assert_same_rows(predictions, labels[600:])
    non_threat_rows = make_edge_case_documents() + [
        row for row, label in zip(rows, labels) if not label[2]
    ]
    filtered_df = chain.drop_flagged(
        documents(make_edge_case_documents() + rows), ["threat"]
    )
    assert_same_rows(
        filtered_df, [(*row, *COLLIDING_COLUMN_VALUES) for row in non_threat_rows]
    )


def test_training_features_use_out_of_fold_predictions():
    empty = np.zeros(0, np.int64)
    chains = [[CategoryModel(empty, empty, bias)] for bias in (-np.inf, 0.0, np.inf)]
    batch = pa.record_batch({"text": ["a", "b", "c", "d"], "fold": [2, 0, 1, 2]})
    assert toxicity._build_training_features(batch, empty, chains)[
        "inputs"
    ].to_pylist() == [[1], [0], [0.5], [1]]


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(1 - features @ [3, -2]))
    rows = pa.table({"label": labels.astype(int), "inputs": list(features)})
    assert np.allclose(
        toxicity._fit_logistic_regression(rows, ridge=0.05), [3, -2, -1], atol=0.1
    )


def test_held_out_recall_and_false_positive_rate_on_sample_data(spark, data_dir):
    docs, labels = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.where("doc_id % 3 > 0").selectExpr(
        "doc_id", "1 - quality as junk", "toxic"
    )
    scores = (
        fit_classifier_chain(docs, train_labels, ["junk", "toxic"])
        .score(docs)
        .toPandas()
    )
    held_out = scores[scores.doc_id % 3 == 0].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    flag_rates = (
        (held_out.toxic_probability >= queries.TOXICITY_THRESHOLD)
        .groupby(held_out.toxic)
        .mean()
    )
    assert flag_rates[1] >= 0.7 and flag_rates[0] <= 0.02


def test_empty_labels_score_zero_and_empty_input_returns_no_rows(documents, table):
    docs = documents([(1, None, None), (2, "text", None)])
    chain = fit_classifier_chain(
        docs, table("doc_id long, a int, b int", []), ["a", "b"]
    )
    assert_same_rows(chain.score(docs), [(1, 0.0, 0.0), (2, 0.0, 0.0)])
    assert (
        chain.score(documents([])).count()
        == chain.drop_flagged(documents([]), ["b"]).count()
        == 0
    )
