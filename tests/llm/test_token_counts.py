import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from slatewise.llm.queries import BYTE_BPE, WORD_BPE
from slatewise.llm.token_counts import apply_edits, build_count_trees
from slatewise.llm.tokenizing import get_vocabulary_path
from tests.llm.corpus import make_edge_case_documents
from tests.support import assert_same_rows

EDIT_SCHEMA = "doc_id long, position long, deleted long, inserted string"
INSERTIONS = [
    "",
    " ",
    "  ",
    "s",
    "'",
    ".",
    "\n",
    "é語🙂",
    "<|endoftext|>",
    " many more words," * 40,
]


def edited(text, edits):
    parts, cursor = [], 0
    for position, deleted, inserted in sorted(set(edits)):
        parts += [text[cursor : max(position, 0)], inserted]
        cursor = max(cursor, position, position + deleted)
    return "".join(parts) + text[cursor:]


@pytest.mark.parametrize("name, leaf_segments", [(BYTE_BPE, 1), (WORD_BPE, 8)])
def test_incremental_counts_match_full_recount_after_multiple_edit_batches(
    documents, table, name, leaf_segments
):
    vocab_path = get_vocabulary_path(name)
    rng = random.Random(3)
    rows = make_edge_case_documents()
    trees, texts = build_count_trees(documents(rows), vocab_path, leaf_segments), [
        (n, text or "") for n, text, _ in rows
    ]
    for _ in range(3):
        edits = [
            (
                n,
                rng.randint(-2, len(text) + 2),
                rng.choice([0, 0, 1, 3, 60]),
                rng.choice(INSERTIONS),
            )
            for n, text in texts
            for _ in range(rng.choice([0, 1, 25]))
        ]
        trees = apply_edits(trees, table(EDIT_SCHEMA, edits), vocab_path, leaf_segments)
        texts = [
            (n, edited(text, [edit[1:] for edit in edits if edit[0] == n is not None]))
            for n, text in texts
        ]

    reference_tokenizer = Tokenizer.from_file(vocab_path)
    result = trees.toArrow()
    expected = [
        (n, text, len(reference_tokenizer.encode(text, add_special_tokens=False)))
        for n, text in texts
    ]
    assert_same_rows(result.select(["doc_id", "text", "n_tokens"]), expected)
    for text, tree in zip(result["text"].to_pylist(), result["tree"].to_pylist()):
        sums = np.reshape(tree, (-1, 2))
        assert (
            sums[1, 0] == len(text)
            and (sums[1 : len(sums) // 2] == sums[2::2] + sums[3::2]).all()
        )


def test_small_edit_reencodes_locally_and_edge_case_edits_are_handled(documents, table):
    vocab_path = get_vocabulary_path(BYTE_BPE)
    trees = build_count_trees(
        documents([(0, " word" * 50_000, None), (1, None, None), (2, "one two", None)]),
        vocab_path,
    )
    edits = [
        (0, 100_000, 5, None),
        (1, 9, None, "one"),
        (1, 9, None, "one"),
        (2, None, 3, "x"),
        (7, 0, 0, "x"),
    ]
    long_doc, null_doc, unchanged_doc = sorted(
        apply_edits(trees, table(EDIT_SCHEMA, edits), vocab_path).collect()
    )
    assert (long_doc.tokens_before, long_doc.n_tokens) == (
        50_000,
        49_999,
    ) and 0 < long_doc.reencoded_chars < 400
    assert (
        null_doc.text,
        null_doc.tokens_before,
        null_doc.n_tokens,
        null_doc.n_edits,
    ) == ("one", 0, 1, 1)
    assert (
        unchanged_doc.n_tokens,
        unchanged_doc.n_edits,
        unchanged_doc.reencoded_chars,
    ) == (2, 0, 0)


def test_handles_empty_inputs(documents, table):
    vocab_path = get_vocabulary_path(BYTE_BPE)
    assert (
        apply_edits(
            build_count_trees(documents([]), vocab_path),
            table(EDIT_SCHEMA, []),
            vocab_path,
        ).count()
        == 0
    )
