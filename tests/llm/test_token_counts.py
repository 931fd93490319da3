"""Test token counts against the ``tokenizers`` and ``sentencepiece`` unigram tokenizers."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from runledger.llm import queries
from runledger.llm.token_counts import (
    UnigramTokenCounter,
    count_tokens,
    counter_for,
    read_vocabulary,
)
from runledger.llm.tokens import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_tuples

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


def make_unigram_token_counter(scores, byte_fallback):
    pieces = [("<unk>", 0.0), *BYTE_PIECES * byte_fallback, *scores.items()]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return lambda text: len(tokenizer.encode(f" {text}")) if text else 0


def serialize_unigram_model(scores):
    """Serialize piece scores as a SentencePiece model protobuf that preserves all spaces."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    pieces = (
        encode_field(1, text.encode()) + struct.pack("<Bf", 0x15, s)
        for text, s in scores.items()
    )
    return (
        unknown_piece
        + b"".join(encode_field(1, piece) for piece in pieces)
        + encode_field(3, b"\x20\x00")
    )


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library_count(model_file):
    return make_unigram_token_counter(*read_vocabulary(Path(model_file).read_bytes()))


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-4, -1), min_size=1
    ),
    st.booleans(),
    st.lists(st.none() | st.text("aaabb ▁é日\n", max_size=14)),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, texts
):
    counts = UnigramTokenCounter(scores, byte_fallback).count(
        pa.array(texts, pa.string())
    )
    assert counts.tolist() == list(
        map(make_unigram_token_counter(scores, byte_fallback), texts)
    )


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"▁": -1, "a": -1, "bc": -1, "▁ab": -2, "c": -1}
    assert UnigramTokenCounter(scores, False).count(pa.array(["abc"])).tolist() == [3]
    assert make_unigram_token_counter(scores, False)("abc") == 3


def test_unigram_model_counts_match_sentencepiece():
    rng = random.Random(0)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    pieces = [
        "▁",
        *(rng.choice(["", "▁"]) + random_string("abé", 3) for _ in range(40)),
    ]
    model = serialize_unigram_model({piece: -rng.randint(1, 6) / 2 for piece in pieces})
    texts = [random_string("aaabbé  日", 60) for _ in range(2000)]
    encoded = SentencePieceProcessor(model_proto=model).encode(texts)
    assert counter_for(model).count(pa.array(texts)).tolist() == list(map(len, encoded))


def test_bpe_model_count_approximates_sentencepiece(model_file, corpus):
    model = Path(model_file).read_bytes()
    texts = [row["text"] for row in corpus]
    exact_count = sum(map(len, SentencePieceProcessor(model_proto=model).encode(texts)))
    assert counter_for(model).count(pa.array(texts)).sum() == pytest.approx(
        exact_count, rel=0.03
    )


def test_sample_corpus_counts_match_reference_tokenizer(
    spark, corpus_dir, corpus, library_count
):
    assert collect_tuples(queries.document_token_counts(spark, corpus_dir)) == [
        (row["doc_id"], len(row["text"].encode()), library_count(row["text"]))
        for row in corpus
    ]


def test_counts_edge_case_long_and_duplicate_documents(
    spark, model_file, library_count
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), "ab" * 100_000]),
        *[(None, "again")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    counts = collect_tuples(count_tokens(docs, model_file), "doc_id", "n_tokens")
    assert counts == [(doc_id, library_count(text)) for doc_id, text in rows]
    assert count_tokens(docs.limit(0), model_file).count() == 0
