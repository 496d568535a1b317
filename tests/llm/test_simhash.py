import random

import numpy as np
import xxhash

from slatewise.llm.gray_index import GrayIndex, gray_rank
from slatewise.llm.simhash import drop_near_duplicates, near_duplicate_components
from tests.llm.corpus import (
    COLLIDING_COLUMN_VALUES,
    generate_random_words,
    make_edge_case_documents,
    words_of,
)
from tests.support import assert_same_rows


def reference_simhash(text):
    words = words_of(text)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, labels, max_distance):
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels


def make_near_duplicate_documents():
    """Build edge-case rows, a chain of cumulative one-word edits to one text, and a cluster of variants of another."""
    rng = random.Random(5)
    rows = make_edge_case_documents()
    chain_words = generate_random_words(rng, 1_500)
    cluster_words = generate_random_words(rng, 600)
    for n in range(100, 400):
        words = chain_words if n < 200 else list(cluster_words)
        words[rng.randrange(len(words))] = f"changed{n}"
        rows.append((n, " ".join(words), "web"))
    return rows


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << 56
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()


def test_gray_index_finds_exactly_the_pairs_within_hamming_distance_per_group():
    rng = np.random.default_rng(0)
    codes = (
        np.bitwise_and.reduce(rng.integers(0, 2**64, (4, 1_001), dtype=np.uint64))
        ^ 0xF0F0_1234_5678_9ABC
    )
    group_ends = np.repeat([1, 600, 1_001], [1, 599, 401])
    positions = np.arange(1_001)
    codes = codes[np.lexsort((gray_rank(codes), group_ends))]
    index = GrayIndex(codes, group_ends)
    assert (
        sum(level.mask[positions // level.span] for level in index.levels) == 2**64 - 1
    ).all()
    adjacency = (np.bitwise_count(codes[:, None] ^ codes) <= 4) & (
        group_ends[:, None] == group_ends
    )
    pairs = np.column_stack(index.later_neighbours(positions, 4, positions))
    assert sorted(pairs.tolist()) == np.argwhere(np.triu(adjacency, 1)).tolist()


def test_components_match_brute_force_when_groups_are_split(documents):
    rows = make_near_duplicate_documents()
    fingerprints = np.array([reference_simhash(text) for _, text, _ in rows], np.uint64)
    null_sentinel = 2**63 - 1
    labels = reference_connected_components(
        fingerprints,
        np.array([null_sentinel if n is None else n for n, _, _ in rows]),
        4,
    ).tolist()
    assert max(map(labels.count, range(100, 200))) > 5
    expected = [
        (row[0], f"{fingerprint:016x}", None if n == null_sentinel else n)
        for row, fingerprint, n in zip(rows, fingerprints, labels)
    ]
    assert_same_rows(
        near_duplicate_components(documents(rows), group_rows=60), expected
    )


def test_deduplication_keeps_one_unmodified_row_per_component(documents):
    text = " ".join(generate_random_words(random.Random(0), 50))
    unique_rows = [
        (2, text, "a"),
        (5, None, None),
        (7, "other", "a"),
        (7, "different", "a"),
        (None, "alone", "a"),
    ]
    duplicate_rows = [
        (2, text, "a"),
        (2, text, "b"),
        (3, text.replace("k", "K"), "a"),
        (None, text, "a"),
        (6, " ", "a"),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(duplicate_rows + unique_rows)),
        [(*row, *COLLIDING_COLUMN_VALUES) for row in unique_rows],
    )


def test_empty_input_has_no_components(documents):
    assert near_duplicate_components(documents([])).count() == 0
