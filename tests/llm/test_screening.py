import random

import numpy as np
import pytest

from slatewise.llm.contexts import ContextMatcher
from slatewise.llm.passages import PassageConfig
from slatewise.llm.screening import find_candidate_pairs


def get_screened_pairs(words, groups, is_source, opens, identity=0.8):
    pair_batches = find_candidate_pairs(words, groups, is_source, opens, 50, identity)
    return [pair for pairs in pair_batches for pair in zip(*pairs.tolist())]


@pytest.mark.parametrize(
    ("n_words", "identity"),
    [(3, 0.8), (50, 0.8), (5_000, 0.8), (50, 0.7), (50, 0.9), (50, 1.0)],
)
def test_screening_has_no_false_negatives(n_words, identity):
    rng = random.Random(n_words)
    reach = PassageConfig(min_identity=identity).reach
    rows = []
    vocabulary = [rng.randrange(1, 2**32) for _ in range(n_words)]

    def apply_random_edits(words, keep_weight):
        choices = (
            [[word], [], [rng.choice(vocabulary)], [word, rng.choice(vocabulary)]]
            for word in words
        )
        return [
            token
            for options in choices
            for token in rng.choices(options, [keep_weight, 1, 1, 1])[0]
        ]

    group_sizes = [60, 2, 9, 60, 30]
    for size in group_sizes:
        text = rng.choices(vocabulary, k=rng.randint(50, 60))
        anchor = rng.randrange(len(text) - 4)
        for keep_weight in rng.choices([12, 25, 1_000], k=size):
            prefix = apply_random_edits(text[:anchor], keep_weight)
            copy = np.array(
                prefix
                + text[anchor : anchor + 4]
                + apply_random_edits(text[anchor + 4 :], keep_weight),
                np.uint32,
            )
            rows.append(np.pad(copy, reach)[len(prefix) : len(prefix) + 2 * reach])
    words = np.stack(rows)
    groups = np.repeat(np.arange(len(group_sizes)), group_sizes)
    indices = np.arange(len(rows))
    is_source = indices % 2 == 0
    matcher = ContextMatcher(words, 50, identity)
    expected = set()
    for row in indices[~is_source]:
        sources = indices[is_source & (groups == groups[row]) & (indices < row)]
        if len(sources):
            expected |= {
                (row, source)
                for source in sources[matcher._share_passage(row, sources)]
            }
    actual = get_screened_pairs(words, groups, is_source, ~is_source, identity)
    assert expected and expected <= set(actual) and actual == sorted(set(actual))
    assert all(source < row and groups[source] == groups[row] for row, source in actual)


def test_screening_prunes_pairs_sharing_only_long_boilerplate():
    reach = PassageConfig().reach
    is_source = np.arange(400) < 300
    words = np.random.default_rng(0).integers(1, 2**32, (400, 2 * reach), np.uint32)
    words[is_source] &= ~np.uint32(1)
    words[~is_source] |= 1
    words[:, reach : reach + 42] = words[0, reach : reach + 42]
    words[399, reach + 49] = words[120, reach + 49]
    assert get_screened_pairs(
        words, np.zeros(400, np.int64), is_source, ~is_source
    ) == [(399, 120)]
