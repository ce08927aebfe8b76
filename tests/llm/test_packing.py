"""Tests for sequence packing: packed sequences must round-trip to the token ids of each full document."""

import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farehouse.llm import nnls, packing, queries, token_cache
from farehouse.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    read_document_rows,
    generate_text,
    with_conflicting_columns,
)


def expected_pieces(rows, tokenizer_path, window):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids[start:][:window]), len(ids), ids[start:][
                :window
            ].tobytes()


def sequence_lengths(pieces):
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == length_by_sequence[piece.sequence_id]
        length_by_sequence[piece.sequence_id] += piece.length
    assert sorted(length_by_sequence) == list(range(len(length_by_sequence)))
    return list(length_by_sequence.values())


def test_query_packs_every_token_once_with_little_padding(
    spark, data_root, tokenizer_dir
):
    data_dir = str(data_root / "sf0.01")
    actual = queries.packed_pieces(spark, data_dir).collect()
    expected = expected_pieces(
        read_document_rows(data_dir), tokenizer_dir / queries.PACKING_TOKENIZER, 4096
    )
    expected_checksums = to_multiset((*piece, crc32(ids)) for *piece, ids in expected)
    assert (
        to_multiset(actual, "doc_id", "start", "length", "doc_tokens", "ids_crc32")
        == expected_checksums
    )
    lengths = sequence_lengths(actual)
    assert max(lengths) <= 4096
    assert np.mean(lengths) >= 0.99 * 4096


@pytest.mark.parametrize(
    ("name", "window"), [(queries.PACKING_TOKENIZER, 1000), ("byte_bpe_50k.json", 64)]
)
def test_edge_case_rows_round_trip_through_packed_sequences(
    strained_spark, tokenizer_dir, name, window
):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(200)),
        *((doc_id, "hot") for doc_id in range(200, 400)),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(strained_spark, rows), "ids", "offset"
    )
    pieces_df = pack_documents(input_df, str(tokenizer_dir / name), window)
    actual = pieces_df.collect()
    columns = ("doc_id", "start", "length", "doc_tokens", "ids")
    assert to_multiset(actual, *columns) == to_multiset(
        expected_pieces(rows, tokenizer_dir / name, window)
    )
    assert max(sequence_lengths(actual)) <= window

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, window, pad_id=7).collect()
    }
    assert all(
        sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        for piece in actual
    )
    for sequence in sequences.values():
        padding = 0 if sequence.tokens.bit_count() == 1 else window - sequence.tokens
        assert (
            np.frombuffer(sequence.ids, "<u4")[sequence.tokens :].tolist()
            == [7] * padding
        )


def test_per_word_encoding_matches_full_text_encoding(tokenizer_dir):
    path = tokenizer_dir / queries.PACKING_TOKENIZER
    rng = random.Random(0)
    encoder = packing._CachingEncoder(path.read_text("utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    frequent_symbols = [
        *"aJs't.,. \n9\u0301\u030c\u03a3\u2028\U0001f6eb",
        "<|endoftext|>",
    ]
    alphabet = [*map(chr, range(0x260)), *frequent_symbols * 30]
    for _ in range(3000):
        text = "".join(rng.choices(alphabet, k=20))
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4")
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_input_returns_no_pieces(spark, tokenizer_dir):
    assert (
        pack_documents(
            make_documents_df(spark, []), str(tokenizer_dir / queries.PACKING_TOKENIZER)
        ).collect()
        == []
    )


def test_nnls_finds_optimal_packing_that_best_fit_misses():
    histogram = {4: 10**9, 3: 2 * 10**9}
    assert nnls.plan_windows(histogram, 10, depth=3).bins == 10**9
    assert nnls.plan_windows(histogram, 10, depth=1).bins > 1.16 * 10**9


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 10**6), min_size=16, max_size=16))
def test_repeat_counts_are_optimal(counts):
    combinations = np.array(list(nnls._iter_integer_partitions(16, 3, 16)))
    target_counts = np.array([0, *counts], float)
    matrix = np.array([np.bincount(row, minlength=17)[1:] for row in combinations]).T
    repeat_counts = nnls.solve_repeat_counts(combinations, target_counts)
    gradient = matrix.T @ (matrix @ repeat_counts - counts)
    assert repeat_counts.min() >= 0
    assert gradient.min() > -0.01
    assert np.abs(gradient[repeat_counts > 0]).max(initial=0) < 0.01


@settings(deadline=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 301), st.integers(1, 30), max_size=25))
def test_plan_assigns_each_piece_once_within_bin_capacity(histogram):
    plan = nnls.plan_windows(histogram, 301, depth=3)
    assigned_counts, bin_loads = Counter(), Counter()
    for run in plan.runs:
        assigned_counts[run.size] += run.items
        for item in range(run.items):
            bin_loads[run.first_bin + item // run.per_bin] += run.size
    assert assigned_counts == histogram
    assert len(bin_loads) == plan.bins
    assert max(bin_loads.values(), default=0) <= 301


def test_full_cache_encodes_correctly_without_eviction(monkeypatch):
    monkeypatch.setattr(token_cache, "_CACHED_WORDS", 3)
    cache_misses = []
    cache = token_cache.TokenCache()
    monkeypatch.setattr(
        cache, "encode_word", lambda word: cache_misses.append(word) or word
    )
    for text in (b"a bb a c bb", b"d bb a c", b""):
        assert cache.encode_words(text.split()) == text.replace(b" ", b"")
    assert cache_misses == [b"a", b"bb", b"c", b"d", b"c"]
