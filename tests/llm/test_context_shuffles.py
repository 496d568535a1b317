import numpy as np
import pyarrow as pa

from slatewise.llm import passages
from slatewise.llm.arrays import rebatch_by_key
from tests.llm.test_passages import get_covered_words, inject_typos, make_unique_words


def test_contexts_are_shuffled_in_rounds_without_missing_duplicates(
    documents, monkeypatch
):
    original_compare = passages._compare
    shuffle_counts = []
    texts = {}

    def compare_spy(members, *args):
        shuffle_counts.append(members.count())
        return original_compare(members, *args)

    monkeypatch.setattr(passages, "_compare", compare_spy)
    monkeypatch.setattr(passages, "_SHUFFLE_FLOOR_BYTES", 0)
    monkeypatch.setattr(passages, "_EXCERPT_WORDS", 64)
    for n in range(8):
        texts[n] = make_unique_words(f"w{n}-", 130)
        texts[10 + n] = inject_typos(texts[n], range(5, 125, 6))
    assert get_covered_words(documents, texts) == {
        10 + n: set(range(130)) for n in range(8)
    }
    assert max(shuffle_counts) < sum(shuffle_counts) / 2


def test_rebatch_by_key_bounds_batch_size_without_splitting_groups():
    keys = np.repeat(np.arange(40), np.arange(40) % 13 + 1)
    batches = pa.table({"key": keys}).to_batches(max_chunksize=9)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 5)
    ]
    assert (
        sum(rebatched, []) == keys.tolist()
        and sum(len(set(batch_keys)) for batch_keys in rebatched) == 40
    )
    assert max(map(len, rebatched)) < 5 + 13 and not list(rebatch_by_key([], "key", 5))
