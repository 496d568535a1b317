from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from slatewise.llm.queries import BYTE_BPE, WORD_BPE
from slatewise.llm.tokenizing import Encoder, SharedEncoder, get_vocabulary_path
from slatewise.llm.words import Words
from tests.llm.corpus import words_of

EDGE_CASE_CHARS = [*"aZ9é'.,!- \n\t\x1c\x85\xa0\u2003\u3000\u0301Σİ語🙂"]
EDGE_CASE_CHARS += ["'s", "'ll", " word", "\nÜber", "<|endoftext|>", "lengthy-word"]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_CHARS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    max_size=5,
)


@cache
def tokenizers(name):
    return Encoder(Path(get_vocabulary_path(name)).read_text()), Tokenizer.from_file(
        get_vocabulary_path(name)
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
def test_segmented_encoding_matches_reference_tokenizer(name, texts):
    encoder, reference_tokenizer = tokenizers(name)
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 1)
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets)[1:-1]] == expected


@settings(deadline=None, database=None, derandomize=True)
@given(texts=TEXTS_STRATEGY)
def test_word_splitting_matches_reference_and_hashes_do_not_collide(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = list(map(words_of, texts))
    spellings = words.spellings().to_pylist()
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == list(map(len, expected))
    assert spellings == [word.encode() for text in expected for word in text]
    assert len(set(spellings)) == len(set(hashes)) == len(set(zip(spellings, hashes)))


def test_rejects_tokenizer_incompatible_with_segmented_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="reach across"):
        SharedEncoder(spark, str(tmp_path / "other.json"))
