import random
from functools import partial
from itertools import pairwise, product

import numpy as np
import pytest

from slatewise.llm import passages
from slatewise.llm.chaining import align_chain, find_collinear_chains
from slatewise.llm.passages import PassageConfig, find_passages, remove_passages
from tests.llm.corpus import COLLIDING_COLUMN_VALUES, make_edge_case_documents, words_of
from tests.support import assert_same_rows


def make_unique_words(prefix, count):
    return [f"{prefix}{n}" for n in range(count)]


def edit_distance(first, second):
    row = offsets = np.arange(len(second) + 1)
    for item in first:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (np.array(second) != item))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def inject_typos(words, positions):
    """Return a copy of the words with synthetic typos at the given positions."""
    return [f"{word}-typo" if n in positions else word for n, word in enumerate(words)]


def get_covered_words(documents, texts):
    """Return the word positions covered by passages per document, checking each passage against its true edit distance."""
    rows = [(n, " ".join(words), None) for n, words in texts.items()]
    covered = {}
    for n, source, start, end, source_start, source_end, identity in find_passages(
        documents(rows)
    ).collect():
        edits = edit_distance(
            texts[n][start:end], texts[source][source_start:source_end]
        )
        assert source < n and end - start >= 50
        assert (
            0.8
            <= identity
            <= 1 - 2 * edits / (end - start + source_end - source_start) + 1e-9
        )
        covered.setdefault(n, set()).update(range(start, end))
    return covered


@pytest.mark.parametrize("seed", range(5))
def test_first_chain_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    anchors = sorted(
        (pos, pos + rng.choice([0, 0, 3, rng.randrange(300)]))
        for pos in rng.sample(range(400), 80)
    )
    best_scores = {}
    for x, y in anchors:
        best_scores[x, y] = 1 + max(
            [
                0,
                *[
                    score - (x - a + y - b) / 40
                    for (a, b), score in best_scores.items()
                    if b < y
                ],
            ]
        )
    chains = find_collinear_chains(anchors, max_gap=20)
    assert sorted(sum(chains, [])) == anchors
    assert all(
        a < x and b < y for chain in chains for (a, b), (x, y) in pairwise(chain)
    )
    assert len(chains[0]) - (
        sum(chains[0][-1]) - sum(chains[0][0])
    ) / 40 == pytest.approx(max(best_scores.values()))


def test_alignments_span_edits_and_short_insertions_but_not_long_ones():
    source = list(range(400))
    words = [
        -1,
        -2,
        *source[10:50],
        -3,
        *source[51:90],
        *source[91:150],
        *[-4] * 10,
        *source[150:250],
        *[-5] * 30,
    ]
    words += source[250:390]
    alignments = align_chain(
        words, source, [(words.index(pos), pos) for pos in (70, 120, 200, 300)], 0.8, 16
    )
    assert alignments == [(2, 251, 10, 250, 12), (281, 421, 250, 390, 0)]


@pytest.mark.parametrize(
    ("length", "cuts", "inserted"), [(90, [45], 10), (60, [30], 7), (74, [25, 45], 8)]
)
def test_short_alignments_are_merged_when_combined_identity_meets_threshold(
    length, cuts, inserted
):
    source, words = list(range(length)), []
    for word in source:
        words += [-1] * inserted * (word in cuts) + [word]
    chain = [(words.index(pos), pos) for pos in (0, *cuts)]
    assert align_chain(words, source, chain, 0.8, 16) == [
        (0, len(words), 0, length, inserted * len(cuts))
    ]
    assert len(align_chain(words, source, chain, 0.95, 16)) == len(chain)


def test_finds_planted_passages_without_false_positives(documents):
    exact = make_unique_words("exact", 50)
    fuzzy = make_unique_words("fuzzy", 210)
    quoted = make_unique_words("quoted", 60)
    fuzzy_copy = [
        f"typo{n}" if n % 30 == 15 else word.upper()
        for n, word in enumerate(fuzzy)
        if n != 100
    ]
    planted = {
        100: make_unique_words("a", 33) + exact + make_unique_words("b", 200) + fuzzy,
        101: fuzzy_copy + make_unique_words("c", 9),
        102: exact + make_unique_words("d", 20) + exact,
        103: exact[:49] + make_unique_words("e", 70) * 2,
        # Every seed shared by 106 and 107 first occurs in 104 or 105, which are too short to be passages.
        104: quoted[:45],
        105: quoted[15:],
        106: make_unique_words("f", 7) + quoted,
        107: quoted + make_unique_words("g", 5),
        108: ["la"] * 300,
        109: ["la"] * 120,
    } | {n: make_unique_words(f"h{n}-", n % 7) + exact for n in range(200, 300)}
    rows = make_edge_case_documents() + [
        (n, " ".join(words), None) for n, words in planted.items()
    ]
    texts = {n: words_of(text) for n, text, _ in rows}
    covered = {}
    for n, source, start, end, source_start, source_end, identity in find_passages(
        documents(rows)
    ).collect():
        edits = edit_distance(
            texts[n][start:end], texts[source][source_start:source_end]
        )
        assert source < n and end - start >= 50
        assert (
            0.8
            <= identity
            <= 1 - 2 * edits / (end - start + source_end - source_start) + 1e-9
        )
        covered.setdefault(n, set()).update(range(start, end))
    expected = {
        101: range(209),
        102: [*range(50), *range(70, 120)],
        107: range(60),
        109: range(120),
    }
    expected |= {n: range(n % 7, n % 7 + 50) for n in range(200, 300)}
    assert covered == {n: set(positions) for n, positions in expected.items()}


def test_finds_short_copies_with_frequent_edits(documents):
    texts = {}
    cases = list(product((50, 60, 75, 100), range(5, 16)))
    for n, (length, step) in enumerate(cases):
        texts[n] = make_unique_words(f"w{n}-", length)
        texts[100 + n] = inject_typos(texts[n], range(step - 1, length - 1, step))
    covered = get_covered_words(documents, texts)
    assert set(covered) == {100 + n for n in range(len(cases))}
    assert all(
        covered[100 + n] >= set(range(length - 4))
        for n, (length, _) in enumerate(cases)
    )


def test_finds_edited_copy_despite_earlier_partial_matches(documents, monkeypatch):
    monkeypatch.setattr(passages, "_GROUP_CONTEXTS", 4, raising=False)
    quoted = make_unique_words("quoted", 60)
    texts = {
        n: make_unique_words(f"a{n}-", n % 3) + (quoted[:45] if n % 2 else quoted[15:])
        for n in range(20)
    }
    texts |= {
        20: make_unique_words("f", 7) + quoted,
        21: inject_typos(quoted, [30]) + make_unique_words("g", 5),
    }
    assert get_covered_words(documents, texts) == {21: set(range(60))}


def test_alignment_extends_far_beyond_sparse_seeds_in_long_copy(documents):
    source = make_unique_words("long", 6_000)
    copy = inject_typos(
        source, {n for n in range(7, 5_990, 8) if not 2_980 < n < 3_020}
    )
    texts_df = documents(
        [(1, " ".join(source), None), (2, " ".join(copy), None)]
    ).select("doc_id", "text", "digest")
    matches_df = passages._match_to_first_occurrence(
        texts_df, partial(passages._winnow, rules=PassageConfig())
    )
    for result_df in passages._align_matches(
        texts_df, matches_df, PassageConfig()
    ), find_passages(texts_df):
        assert_same_rows(
            result_df.select("start", "end", "source_start", "source_end"),
            [(0, 6_000, 0, 6_000)],
        )


def test_finds_duplicate_spanning_the_boundary_of_two_copied_passages(documents):
    texts, expected = {}, {}
    for n in range(0, 48, 4):
        first = make_unique_words(f"p{n}-", 60)
        second = make_unique_words(f"q{n}-", 60)
        texts |= {
            n: first,
            n + 1: second,
            n + 2: first + second,
            n + 3: first[30:] + second[:30],
        }
        expected |= {n + 2: set(range(120)), n + 3: set(range(60))}
    assert get_covered_words(documents, texts) == expected


def test_remove_passages_preserves_first_occurrences_and_other_content(documents):
    passage = " ".join(make_unique_words("Mot-é", 60))
    unchanged = [
        (None, f"First: {passage}", None),
        (4, None, None),
        (5, " short ", "a"),
        (5, " short ", "a"),
    ]
    duplicates = [(2, f" Début\t{passage}\n\nThe End ", "a")] * 2 + [
        (2, f"other {passage}", "b"),
        (3, passage, "a"),
    ]
    trimmed = [(2, " Début\tThe End ", "a", 1, 2, 15, 4, 5, 6)] * 2 + [
        (2, "other ", "b", 1, 2, 6, 4, 5, 6)
    ]
    cleaned_df = remove_passages(
        documents(unchanged + duplicates), length_column="rate"
    )
    assert_same_rows(
        cleaned_df, [(*row, *COLLIDING_COLUMN_VALUES) for row in unchanged] + trimmed
    )


def test_handles_empty_input_and_rejects_invalid_config(documents):
    assert find_passages(documents([])).count() == 0
    with pytest.raises(ValueError, match="must fit"):
        PassageConfig(min_words=20)
