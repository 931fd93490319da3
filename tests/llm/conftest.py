"""Shared sample corpus and tokenizer fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from runledger.llm.queries import TOKENIZER
from runledger.llm.tokens import tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return tokenizer_path(TOKENIZER)


@pytest.fixture(scope="session")
def encode(tokenizer_file):
    """Return a reference encoder that gets token IDs directly from the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
