"""Vectorized word splitting, hashing and tokenization match per-row results."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from hirelake.llm.texts import TextBuffer, text_chunk_slices
from hirelake.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXTS = st.lists(
    st.none() | st.text("aAbs'1. \n\t\x1cé  　“🙂", max_size=40), max_size=8
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@given(TEXTS)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None)
def test_words_match_whitespace_split_and_hash_without_collisions(texts):
    buffer = TextBuffer(pa.array(["skipped", *texts], pa.string())[1:]).lower_ascii()
    word_spans = buffer.words(~buffer.is_white_space())
    expected = [(text or "").encode().lower().split() for text in texts]
    all_words = [word for words in expected for word in words]
    assert buffer.spans(word_spans.starts, word_spans.lengths).to_pylist() == all_words
    assert np.diff(word_spans.offsets).tolist() == list(map(len, expected))
    hashes = buffer.hashes(word_spans.starts, word_spans.lengths).tolist()
    assert len(set(zip(hashes, all_words))) == len(set(hashes)) == len(set(all_words))


@given(TEXTS)
@settings(deadline=None)
def test_punctuation_and_emoji_separate_alphanumeric_words(texts):
    buffer = TextBuffer(pa.array(texts, pa.string()))
    word_spans = buffer.words(buffer.is_alphanumeric())
    expected = [
        word.encode() for text in texts for word in re.findall(r"[^\W_]+", text or "")
    ]
    assert buffer.spans(word_spans.starts, word_spans.lengths).to_pylist() == expected


def test_oversized_text_gets_its_own_chunk():
    chunks = text_chunk_slices(pa.array(["ab", None, "cd", "x" * 9, "e"]), 4)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [(0, 3), (3, 4), (4, 5)]


@given(TEXTS)
@example(EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=500)
def test_batch_encoding_matches_per_row_encoding(tokenizer, texts):
    lengths, ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encoding.encode_ordinary(text or "") for text in texts]
    assert lengths.tolist() == list(map(len, expected))
    assert ids.tolist() == [token for tokens in expected for token in tokens]
    assert tokenizer.end_of_document not in ids


@pytest.mark.parametrize("character", [" ", "\n", "\u3000", "x"])
def test_long_single_character_run_round_trips(tokenizer, character):
    text = f"a {character * 1_500_000} b"
    assert (
        tokenizer.encoding.decode(tokenizer.encode(pa.array([text]))[1].tolist())
        == text
    )
