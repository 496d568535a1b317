"""Synthetic documents and vectors for tests."""

import random
import re

import numpy as np

SYLLABLES = ("ka", "lo", "mi", "ter", "und", "é", "sch", "an", "ro", "vu", "pe", "ix")

# Includes extra columns whose names collide with the operators' internal columns.
DOCUMENT_SCHEMA = "doc_id long, text string, source string, row int, digest int, rate int, copies int, identity int, `a.b` int"
COLLIDING_COLUMN_VALUES = (1, 2, 3, 4, 5, 6)


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_edge_case_documents() -> list[tuple]:
    """Return (id, text, source) rows: typical ones, then nulls, blanks, duplicates, unusual Unicode and long texts."""
    rng = random.Random(1)
    sources = ["web", "web", "books", "Wiki", "émails"]
    rows = [
        (
            n,
            " ".join(generate_random_words(rng, rng.randint(1, 300))) + ".",
            rng.choice(sources),
        )
        for n in range(60)
    ]
    return rows + [
        (60, None, "web"),
        (61, "", None),
        (62, " \t\n\v\f\r ", "blank"),
        (None, "A row without an id.", None),
        (None, "Another ROW without an id, É and ß.", "web"),
        rows[0],
        rows[0],
        (1, "The same id, but another text.", "books"),
        (
            -(2**62),
            "no\xa0break  x\u0085 it's  'll\n\n 語,語 🙂. e\u0301 <|endoftext|> ▁ 1,000.5\x00",
            "web",
        ),
        (2**62, " ".join(generate_random_words(rng, 40_000)), "books"),
        (63, "x" * 20_000, "web"),
    ]


def make_edge_case_vectors() -> list[tuple]:
    """Return (id, vector) rows with varying norms, a third of them identical, followed by invalid vectors."""
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(900, 6)) * rng.uniform(0.2, 3, (900, 1))).astype(
        np.float32
    )
    vectors[::3] = 2 * vectors[1]
    rows = list(enumerate(vectors.tolist()))
    invalid = [
        None,
        [0.0] * 6,
        [],
        [1.0, None],
        [float("nan")] * 6,
        [1.0, float("-inf")],
        [4.0, 4.0],
    ]
    return [
        *rows,
        rows[20],
        (None, [9.0] * 6),
        *[(1_000 + 20 * n, vector) for n, vector in enumerate(invalid)],
    ]


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = {
            n: sum(x * y for x, y in zip(vectors[query_id], vec))
            for n, vec in vectors.items()
            if n != query_id
        }
        top_ids = sorted(
            scores, key=lambda neighbor_id: (-scores[neighbor_id], neighbor_id)
        )[:k]
        results += [
            (query_id, rank, neighbor_id, scores[neighbor_id])
            for rank, neighbor_id in enumerate(top_ids, 1)
        ]
    return results


def filter_finite_vectors(rows: list[tuple]) -> dict[int, list]:
    return {
        n: v
        for n, v in rows
        if None not in (n, v) and None not in v and np.isfinite(v).all()
    }
