import random

import numpy as np
import pytest

from slatewise.llm.arrays import ranges
from slatewise.llm.chaining import find_passage_through_anchor
from slatewise.llm.contexts import ContextMatcher
from slatewise.llm.passages import PassageConfig


@pytest.mark.parametrize("n_words", [3, 50, 5_000])
def test_context_matcher_agrees_with_alignment(n_words):
    rng = random.Random(n_words)
    reach = PassageConfig().reach
    outcomes = set()
    vocabulary = [rng.randrange(1, 2**32) for _ in range(n_words)]

    def apply_random_edits(words):
        choices = (
            [[word], [], [rng.choice(vocabulary)], [word, rng.choice(vocabulary)]]
            for word in words
        )
        return [
            token
            for options in choices
            for token in rng.choices(options, [9, 1, 1, 1])[0]
        ]

    def get_context(words, position):
        return np.pad(np.array(words, np.uint32), reach)[
            position : position + 2 * reach
        ]

    for _ in range(100):
        words = rng.choices(vocabulary, k=rng.randint(45, 99))
        anchor = rng.randrange(len(words) - 4)
        prefix = apply_random_edits(words[:anchor])
        source = (
            prefix
            + words[anchor : anchor + 4]
            + apply_random_edits(words[anchor + 4 :])
        )
        is_passage = (
            find_passage_through_anchor(words, source, (anchor, len(prefix)), 50, 0.8)
            is not None
        )
        matcher = ContextMatcher(
            np.stack([get_context(source, len(prefix)), get_context(words, anchor)]),
            50,
            0.8,
        )
        assert list(matcher.sources(1, np.array([0]), opens=True)) == [0] * is_passage
        outcomes.add(is_passage)
    assert outcomes == {True, False}


def test_finds_source_despite_boilerplate_without_candidate_explosion(monkeypatch):
    rng = np.random.default_rng(0)
    reach = PassageConfig().reach
    candidate_counts = []
    words = rng.integers(1, 2**32, (600, 2 * reach), np.uint32)
    words[:, reach : reach + 25] = words[0, reach : reach + 25]
    words[599, reach : reach + 50] = words[300, reach : reach + 50]

    def ranges_spy(starts, lengths):
        candidate_counts.append(lengths.sum())
        return ranges(starts, lengths)

    monkeypatch.setattr("slatewise.llm.contexts.ranges", ranges_spy)
    assert list(
        ContextMatcher(words, 50, 0.8).sources(599, np.arange(7, 599), opens=True)
    ) == [300]
    assert sum(candidate_counts) < 2 * len(words)
