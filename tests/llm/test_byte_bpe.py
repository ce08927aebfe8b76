"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import random
import sys
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import queries
from farehouse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, merge_bytes, read_ranks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    read_document_rows,
    with_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return read_ranks(str(tokenizer_dir / queries.BYTE_RANKS))


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_digests_match_tiktoken_ids_and_original_text(spark, small_dir, ranks):
    encode = make_tiktoken_encoder(ranks)
    expected = [
        (
            doc_id,
            len(ids := np.array(encode(text), "<u4")),
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_document_rows(small_dir)
    ]
    assert to_multiset(
        queries.token_digests(spark, small_dir).collect()
    ) == to_multiset(expected)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    rng = random.Random(0)
    alphabet = "ab'sStdl  \n\r\t19.,\x1c\x85\xa0é\u0301٣ \u3000中\U0001f6eb"
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "".join(rng.choices(alphabet, k=doc_id))) for doc_id in range(200)),
    ]
    tokenizer = ByteBpe(spark, ranks)
    encode = make_tiktoken_encoder(ranks)
    encoded_df = with_conflicting_columns(
        make_documents_df(spark, rows), "ids"
    ).withColumn("ids", tokenizer.encode("text"))
    actual = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert np.frombuffer(row.ids, "<u4").tolist() == encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_pretokenization_matches_tiktoken_for_all_non_ascii_code_points(spark):
    # With these merges, the ids reveal whether a character shares a pre-token with a letter, digit or punctuation mark.
    pairs = [
        bytes([first, second]) for first in b"a1!" for second in range(0x80, 0x100)
    ]
    ranks = SINGLE_BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    characters = [
        chr(code)
        for code in range(0x80, sys.maxunicode + 1)
        if not 0xD800 <= code < 0xE000
    ]
    rows = [
        (
            doc_id,
            "".join(f"a{char}\n1{char}\n!{char}\n" for char in characters[doc_id::64]),
        )
        for doc_id in range(64)
    ]
    encoded = (
        make_documents_df(spark, rows, 8)
        .select("text", ByteBpe(spark, ranks).encode("text"))
        .collect()
    )
    encode = make_tiktoken_encoder(ranks)
    assert all(
        np.array_equal(np.frombuffer(ids, "<u4"), encode(text)) for text, ids in encoded
    )


@settings(deadline=None)
@given(
    st.text("abc", min_size=1, max_size=70),
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
)
def test_merge_breaks_ties_by_leftmost_pair_for_any_vocabulary(word, tokens):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert merge_bytes(word.encode(), ranks) == make_tiktoken_encoder(ranks)(word)


def test_invalid_token_ids_decode_to_null(spark):
    cases = {
        None: b"",
        b"a\0\0\0": b"a",
        b"a\0\0": None,
        b"a\0\0\0\0\1\0\0": None,
        b"\xff" * 4: None,
    }
    decoded_col = ByteBpe(spark, SINGLE_BYTE_RANKS | {b"ab": 300}).decode("ids")
    df = spark.createDataFrame([(ids,) for ids in cases], "ids binary")
    assert dict(df.select("ids", decoded_col).collect()) == cases


def test_empty_input_returns_no_rows_and_incomplete_vocabulary_raises(spark):
    assert (
        make_documents_df(spark, [])
        .select(ByteBpe(spark, SINGLE_BYTE_RANKS).encode("text"))
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="every single byte"):
        ByteBpe(spark, {b"a": 0})
