import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from slatewise.llm import passages, sketches
from slatewise.llm.arrays import find_representative_indices
from slatewise.llm.chaining import find_passage_through_anchor
from slatewise.llm.passages import PassageConfig
from tests.llm.test_passages import make_unique_words
from tests.support import assert_same_rows


@pytest.mark.parametrize("n_values", [0, 1, 5, 50_000])
def test_each_distinct_hash_has_one_representative(n_values):
    hashes = np.random.default_rng(0).integers(-20_000, 20_000, n_values) << 40
    indices = find_representative_indices(hashes)
    assert (hashes[indices] == hashes).all() and len(set(indices)) == len(set(hashes))


def test_bucketed_seed_matching_matches_brute_force(table):
    ids = [*range(-5, 30), None, None, 7]
    texts = [
        make_unique_words(f"own{n}-", 30) * 3
        + make_unique_words(f"shared{n % 9}-", 40)
        + ["la"] * n
        for n in range(len(ids))
    ]
    rows = [
        (doc_id, " ".join(words), -n)
        for n, (doc_id, words) in enumerate(zip(ids, texts))
    ]
    docs = table("doc_id long, text string, digest int", rows)
    winnow = partial(passages._winnow, rules=PassageConfig())
    occurrences_by_seed, expected = {}, []
    for batch in docs.toArrow().combine_chunks().to_batches():
        for seed in pa.table(winnow(batch)).to_pylist():
            occurrences_by_seed.setdefault(seed.pop("seed"), []).append(
                tuple(seed.values())
            )
    for occurrences in occurrences_by_seed.values():
        first = min(
            occurrences, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        expected += [(*row, *first) for row in occurrences] * (
            len({row[:2] for row in occurrences}) > 1
        )
    assert_same_rows(
        passages._match_to_first_occurrence(docs.repartition(3), winnow, 5), expected
    )


@pytest.mark.parametrize("identity", [0.6, 0.8, 0.9])
def test_sketch_filter_has_no_false_negatives_across_groups_and_shuffle_rounds(
    table, monkeypatch, identity
):
    monkeypatch.setattr(sketches, "_GROUP_SKETCHES", 16)
    monkeypatch.setattr(sketches, "_SHUFFLE_FLOOR_BYTES", 100_000)
    rng, rows, expected = random.Random(1), [], set()

    def apply_random_edits(words):
        choices = (
            [[word], [], [rng.randint(1, 255)], [word, rng.randint(1, 255)]]
            for word in words
        )
        return [
            token
            for options in choices
            for token in rng.choices(options, [3 / (1 - identity) - 4, 1, 1, 1])[0]
        ]

    for n in range(0, 240, 2):
        words = rng.choices(range(1, 256), k=rng.randint(45, 99))
        anchor = rng.randrange(len(words) - 4)
        seed = rng.choice([-1, -1, n])
        state = rng.choice([1, 2])
        prefix = apply_random_edits(words[:anchor])
        source = (
            prefix
            + words[anchor : anchor + 4]
            + apply_random_edits(words[anchor + 4 :])
        )
        occurrences = np.array(
            [(seed, len(prefix), n, sketches.SERVES), (seed, anchor, -1, state)],
            sketches.OCCURRENCE_DTYPE,
        )
        rows += [
            (n + k, 0, bytes(sketch), occurrences[k].tobytes())
            for k, sketch in enumerate((source, words))
        ]
        expected |= (
            {n, n + 1}
            if find_passage_through_anchor(
                words, source, (anchor, len(prefix)), 50, identity
            )
            else set()
        )
    sketches_df = table(
        "doc_id long, digest int, sketch binary, occurrences binary", rows
    )
    sizes = {"sketch": 0, "occurrences": len(rows) * sketches.OCCURRENCE_DTYPE.itemsize}
    limits = sketches.PassageLimits(
        50, identity, PassageConfig(min_identity=identity).reach
    )
    candidates_df = sketches.find_candidate_occurrences(
        sketches_df, table("seed long", [(-1,)]), sizes, limits
    )
    assert expected and expected <= {
        row.doc_id
        for row in candidates_df.collect()
        if (row.opens is None) != row.doc_id % 2
    }
