import numpy as np
import pytest

from slatewise.llm import passages
from slatewise.llm.passages import PassageConfig
from tests.llm.test_passages import get_covered_words, inject_typos, make_unique_words


def test_seeds_inside_boilerplate_are_compared_only_to_sources_with_a_different_prefix(
    documents, monkeypatch
):
    original_compare = passages._compare
    shuffle_counts = []
    phrase = make_unique_words("stock", 16)

    def compare_spy(members, *args):
        shuffle_counts.append(members.filter("position between 6 and 17").count())
        return original_compare(members, *args)

    monkeypatch.setattr(passages, "_compare", compare_spy)
    monkeypatch.setattr(passages, "_GROUP_CONTEXTS", 8)
    texts = {
        n: make_unique_words(f"a{n}-", 5 + n)
        + phrase[n:]
        + make_unique_words(f"b{n}-", 40)
        for n in range(1, 13)
    }
    texts |= {
        n: make_unique_words(f"a{n}-", 5) + phrase + make_unique_words(f"b{n}-", 40)
        for n in range(100, 300)
    }
    texts[300] = inject_typos(texts[200][:52], range(21, 50, 4))
    assert get_covered_words(documents, texts) == {300: set(range(52))}
    assert sum(shuffle_counts) < 3 * 12 * len(texts)


@pytest.mark.parametrize("n_seeds", [0, 3, 7, 60, 100, 150])
def test_dense_region_mask_matches_brute_force(n_seeds):
    positions = np.sort(
        np.random.default_rng(n_seeds).choice(1_200, n_seeds, replace=False)
    )
    expected = set()
    for first in range(n_seeds):
        for last in range(first, n_seeds):
            n_words = max(positions[last] - positions[first] + 4, 50)
            if 5 * (last - first + 1) >= n_words - 15:
                expected.update(range(first, last + 1))
    mask = passages._dense_region_mask(
        positions, 7, PassageConfig(seed_words=4, window=1)
    )
    assert set(np.flatnonzero(mask)) == expected
