import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetloom.llm import byte_bpe
from fleetloom.llm.merge_replay import MergeTable
from fleetloom.llm.queries import BYTE_BPE_RANKS, byte_bpe_round_trip
from fleetloom.sources.tables import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows


def build_tiktoken_encoding(table: MergeTable) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(table.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_bytes(encoding: tiktoken.Encoding, text: str | None) -> bytes:
    return np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def table(tokenizer_dir) -> MergeTable:
    return byte_bpe.read_ranks(f"{tokenizer_dir}/{BYTE_BPE_RANKS}")


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), unique=True, min_size=4, max_size=25
    ),
    st.lists(st.text("ab", min_size=1, max_size=30), min_size=1, max_size=12),
)
def test_merge_table_matches_tiktoken_for_any_rank_order(tokens, words):
    vocab = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    table = MergeTable.from_ranks({token: rank for rank, token in enumerate(vocab)})
    assert table.encode(pa.array(words)).to_pylist() == list(
        map(build_tiktoken_encoding(table).encode_ordinary, words)
    )


def test_edge_cases_match_tiktoken_and_round_trip(spark, table):
    encoding = build_tiktoken_encoding(table)
    actual = byte_bpe.decode(
        byte_bpe.encode(
            documents(spark, make_edge_case_rows(), "ids", "decoded"), table
        ),
        table,
    )
    expected = [
        (doc_id, encode_to_bytes(encoding, text), (text or "").encode())
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert Counter(collect_rows(actual)) == Counter(expected)
    assert (
        byte_bpe.decode(byte_bpe.encode(documents(spark, []), table), table).count()
        == 0
    )


def test_unknown_ids_decode_to_null_and_null_ids_to_empty_bytes(spark, table):
    rows = [
        (1, np.array([64, 10**6], "<u4").tobytes()),
        (2, None),
        (3, encode_to_bytes(build_tiktoken_encoding(table), "fine")),
    ]
    decoded = byte_bpe.decode(
        create_literal_df(spark, rows, "doc_id long, ids binary").coalesce(1), table
    )
    assert collect_rows(decoded.drop("ids")) == [(1, None), (2, b""), (3, b"fine")]


def test_round_trip_query_hashes_every_document(spark, medium_dir, table):
    encoding = build_tiktoken_encoding(table)
    expected = []
    for doc_id, text, _ in read_table_rows(medium_dir):
        ids = encode_to_bytes(encoding, text)
        expected.append(
            (
                doc_id,
                len(ids) // 4,
                *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
            )
        )
    assert sorted(collect_rows(byte_bpe_round_trip(spark, medium_dir))) == sorted(
        expected
    )
