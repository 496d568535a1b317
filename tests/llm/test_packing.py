import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from slatewise.llm.packing import assemble_sequences, pack_documents
from slatewise.llm.queries import BYTE_BPE
from slatewise.llm.tokenizing import get_vocabulary_path
from tests.llm.corpus import make_edge_case_documents
from tests.support import assert_same_rows


def reference_deficit_round_robin(pending_tokens, shares, window):
    """Return the source of each packed token, in deficit round-robin order."""
    deficits, token_sources = Counter(), []
    while sum(pending_tokens.values()):
        for source in sorted(shares):
            deficits[source] += shares[source] * window
            n_tokens = min(math.floor(deficits[source]), pending_tokens[source])
            deficits[source] -= n_tokens
            pending_tokens[source] -= n_tokens
            token_sources += [source] * n_tokens
    return token_sources


def test_edge_case_tokens_are_packed_exactly_once_without_gaps(spark, documents):
    rows = make_edge_case_documents()
    vocab_path = get_vocabulary_path(BYTE_BPE)
    packed_df = spark.createDataFrame(
        pack_documents(documents(rows), vocab_path, 100, block_windows=16).toArrow()
    )
    ids_by_document = defaultdict(list)
    stream = []
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    for piece in pieces:
        ids, document_ids = (
            np.frombuffer(piece.ids, "<u4").tolist(),
            ids_by_document[piece.doc_id, piece.occurrence],
        )
        assert (piece.sequence_id, piece.offset) == divmod(
            len(stream), 100
        ) and piece.start == len(document_ids)
        assert 0 < piece.length == len(ids) <= 100 - piece.offset
        document_ids += ids
        stream += ids
    assert all(
        piece.doc_tokens == len(ids_by_document[piece.doc_id, piece.occurrence])
        for piece in pieces
    )
    reference_tokenizer = Tokenizer.from_file(vocab_path)
    expected = [
        (n, [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for n, text, _ in rows
    ]
    assert_same_rows([(n, ids) for (n, _), ids in ids_by_document.items()], expected)

    sequences = sorted(assemble_sequences(packed_df, 100).collect())
    padding = 0 if (len(stream) % 100).bit_count() == 1 else -len(stream) % 100
    assert [token for row in sequences for token in row.ids] == stream + [0] * padding


def test_order_matches_sequential_round_robin_regardless_of_blocks_and_partitions(
    documents,
):
    docs = documents([(n, " word" * (n % 37), "aabc"[n % 4]) for n in range(400)])
    shares = {"a": Fraction(9, 16), "b": Fraction(55, 128), "c": Fraction(1, 128)}
    pieces = pack_documents(
        docs, get_vocabulary_path(BYTE_BPE), 50, shares, block_windows=2
    ).collect()
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    token_sources = [
        piece.source for piece in sorted_pieces for _ in range(piece.length)
    ]
    assert token_sources == reference_deficit_round_robin(
        Counter(token_sources), shares, 50
    )
    for start in range(0, 3_000, 50):
        assert all(
            abs(token_sources[start : start + 50].count(source) - 50 * share) < 3
            for source, share in shares.items()
        )
    assert_same_rows(
        pack_documents(docs.repartition(3), get_vocabulary_path(BYTE_BPE), 50, shares),
        pieces,
    )


def test_sequence_with_power_of_two_length_is_not_padded(table):
    pieces = table(
        "sequence_id long, offset long, length long, ids binary",
        [(n, 0, n, bytes(4 * n)) for n in (3, 4)],
    )
    assert_same_rows(
        assemble_sequences(pieces, 6, 9).select("ids"),
        [([0, 0, 0, 9, 9, 9],), ([0, 0, 0, 0],)],
    )


def test_handles_empty_input_and_rejects_zero_share(documents):
    assert pack_documents(documents([]), get_vocabulary_path(BYTE_BPE)).count() == 0
    with pytest.raises(ValueError, match="positive"):
        pack_documents(documents([]), get_vocabulary_path(BYTE_BPE), shares={"web": 0})
