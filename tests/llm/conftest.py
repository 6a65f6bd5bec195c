"""Shared table and tokenizer fixtures for the corpus tests."""

import base64

import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import DataFrame

from liftworks.llm.tokens.byte_bpe import SPLIT_PATTERN
from liftworks.llm.tokens.files import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Edge cases: null/duplicate IDs, duplicate rows, null/empty/long text, conflicting columns."""
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.fixture(scope="session")
def library_bpe() -> tiktoken.Encoding:
    lines = resolve_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
