"""Test the optimized byte-level encoder against the ``tokenizers`` library."""

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runledger.llm.tokens import ByteLevelEncoder, Encoder, encoder_for, tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x7f",
    "\x85",
    "\xa0",
    " ",
    "　",
    " ",
]
TEXT_FRAGMENTS += [
    "'s",
    "'",
    "the",
    "é",
    "€",
    "¿",
    "7",
    ".",
    "😀",
    "日",
    "<|endoftext|>",
]
TEXTS = st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def forgetful(tokenizer_file):
    return ByteLevelEncoder(Path(tokenizer_file).read_bytes(), remembered_words=20)


@settings(max_examples=500, deadline=None)
@given(texts=TEXTS)
def test_splitting_on_spaces_preserves_token_ids(forgetful, encode, texts):
    assert encode_texts(forgetful, texts) == list(map(encode, texts))


def test_sample_edge_case_and_long_texts_match_library(tokenizer_file, encode, corpus):
    texts = [row["text"] for row in corpus[:200]] + EDGE_CASE_TEXTS
    texts += ["ab" * 300_000, " " * 1_200_000 + "x", "\n" * 1_200_000]
    encoder = encoder_for(Path(tokenizer_file).read_bytes())
    assert isinstance(encoder, ByteLevelEncoder)
    assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_other_tokenizer_types_fall_back_to_library():
    path = tokenizer_path("word_bpe_49k.json")
    encoder = encoder_for(Path(path).read_bytes())
    text = "Two  Words"
    assert isinstance(encoder, Encoder)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(encoder, [text, None]) == [expected, []]
