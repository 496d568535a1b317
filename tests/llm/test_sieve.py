import numpy as np
import pyarrow as pa

from slatewise.llm.arrays import get_lengths, splitmix64
from slatewise.llm.sieve import pack, find_repeated_occurrences, build_membership_filter


def test_repeated_hash_lookup_matches_brute_force(spark):
    rng, (doc_numbers, positions) = np.random.default_rng(1), np.divmod(
        np.arange(6_000), 100
    )
    hashes = splitmix64(rng.integers(4_000, size=6_000, dtype=np.uint64))
    is_query = rng.random(6_000) < 0.7
    task_masks = [doc_numbers % 3 == task for task in range(4)]
    packed = [
        pa.table(
            pack(hashes[mask], doc_numbers[mask], positions[mask], is_query[mask], 7)
        )
        for mask in task_masks
    ]
    assert [len(rows) for rows in packed] == [7, 7, 7, 0]

    repeats_df = find_repeated_occurrences(
        spark.createDataFrame(pa.concat_tables(packed))
    )
    expected = is_query & [
        value in hashes[: 100 * doc_number]
        for value, doc_number in zip(hashes, doc_numbers)
    ]
    assert sorted(repeats_df.select("number", "position").collect()) == list(
        zip(doc_numbers[expected], positions[expected])
    )
    passes_filter = build_membership_filter(repeats_df, repeats_df.count())(hashes)
    is_member = np.isin(hashes, hashes[expected])
    assert passes_filter[is_member].all() and passes_filter[~is_member].mean() < 0.05


def test_hot_hash_is_spread_across_all_buckets():
    packed = pack(
        np.full(800, 5, np.uint64),
        np.arange(800),
        np.zeros(800, int),
        np.ones(800, bool),
        8,
    )
    assert len(packed["bucket"]) == 8 and get_lengths(packed["kinds"]).max() <= 101
