import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from slatewise.llm import queries
from slatewise.llm.perfect_hash import get_buckets, find_displacements, get_slots
from slatewise.llm.token_store import TokenStore, write_token_store
from slatewise.llm.tokenizing import get_vocabulary_path
from tests.llm.corpus import make_edge_case_documents
from tests.support import assert_same_rows, settings


@pytest.fixture(scope="module")
def encode():
    reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.WORD_BPE))
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    ]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 7, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys, dtype=np.uint64)
    displacements = find_displacements(keys)
    assert sorted(
        get_slots(keys, displacements[get_buckets(keys, n_keys)], n_keys)
    ) == list(range(n_keys))
    assert displacements.nbytes <= 2 * n_keys + 4


def test_edge_case_rows_round_trip_via_key_lookup_and_raw_shards(
    spark, documents, table, encode, tmp_path
):
    rows = make_edge_case_documents()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_store(
            documents(rows), str(tmp_path), get_vocabulary_path(queries.WORD_BPE)
        )
    store = TokenStore.open(spark, str(tmp_path))
    stored = sorted(store.fetch(store.keys(spark)).collect(), key=lambda row: row.start)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored]
    assert_same_rows(
        zip([row.doc_id for row in stored], ids),
        [(n, encode(text)) for n, text, _ in rows],
    )
    assert [row.doc_id for row in stored] == sorted(
        n for n, _, _ in rows if n is not None
    ) + [None, None]
    assert [store.get(row.doc_id, row.occurrence).tolist() for row in stored] == ids

    shards = sorted(tmp_path.glob("*/payload/*.bin"))
    raw_ids = np.frombuffer(b"".join(map(Path.read_bytes, shards)), "<u2").tolist()
    assert (
        len(shards) > 1
        and raw_ids == sum(ids, [])
        and [raw_ids[row.start :][: row.n_tokens] for row in stored] == ids
    )

    assert store.get(0, occurrence=3) is None and all(
        store.get(n) is None for n in range(1_000, 1_300)
    )
    lookup_df = table("doc_id int, part string", [(5, "x"), (5, "x"), (999, "x")])
    assert [row.doc_id for row in store.fetch(lookup_df).collect()] == [5, 5]


def test_missing_store_raises_and_empty_store_returns_no_rows(
    spark, documents, tmp_path
):
    with pytest.raises(FileNotFoundError):
        TokenStore.open(spark, str(tmp_path))
    store = write_token_store(
        documents([]), str(tmp_path), get_vocabulary_path(queries.WORD_BPE)
    )
    assert store.fetch(store.keys(spark)).count() == 0 and store.get(1) is None
