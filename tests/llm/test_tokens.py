"""Tests that the caching encoder exactly matches the tokenizer's output on whole texts."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civitome.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.corpus import EDGE_CASE_TEXTS

FRAGMENTS = [
    *" \n\t\r.,'aZ1é東😀\x00\x1c\x85\xa0    　",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return CachingEncoder(vocabulary.definition())


def encode_texts(encoder: CachingEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_matches_tokenizer_on_arbitrary_texts(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_matches_tokenizer_when_cache_overflows(
    encoder, plain_ids, odd_corpus, monkeypatch
):
    monkeypatch.setattr("civitome.llm.tokens._MAX_MEMO_BYTES", 500)
    for text in odd_corpus.texts().values():
        assert encode_texts(encoder, [text]) == [plain_ids(text)]


def test_falls_back_to_whole_text_encoding_for_other_tokenizers():
    vocabulary = Vocabulary.named("word_bpe_49k.json", end_id=0)
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        encode_texts(CachingEncoder(vocabulary.definition()), EDGE_CASE_TEXTS)
        == expected
    )
