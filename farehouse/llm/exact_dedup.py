"""Exact deduplication with a Bloom prefilter, so that only candidate duplicates are shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    count,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
    zeroifnull,
)

from farehouse.llm.batches import apply_batch_udf
from farehouse.llm.counters import SparseCounts, sum_counters
from farehouse.llm.frames import store
from farehouse.llm.words import mix64, top_bits

MAX_FILTER_BITS = 29

_CELLS_PER_ROW = 16
_NUM_HASHES = 4


def find_exact_duplicates(
    documents: DataFrame, max_filter_bits: int = MAX_FILTER_BITS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are duplicates if they match after removing ASCII whitespace, so null, empty and blank texts
    form one group. Each group keeps its longest text, breaking ties by lowest id with nulls last.
    Exactly one row is kept even if identical rows tie. Other columns are ignored, and empty input
    produces empty output.

    The Bloom filter uses at most ``2 ** max_filter_bits`` bits, 64 MB by default. An undersized filter
    causes more rows to be shuffled but never changes the result.
    """
    digests = store(
        documents.select(
            "doc_id",
            _text_sha256().alias("text_sha256"),
            _dedup_sort_key().alias("preference"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    is_candidate = _build_duplicate_prefilter(digests, max_filter_bits)
    candidates = digests.filter(is_candidate)
    groups = candidates.groupBy("text_sha256").agg(
        F.min(struct("preference", "serial")).alias("best"),
        count("*").alias("group_size"),
    )
    decisions = candidates.join(store(groups), "text_sha256").selectExpr(
        "doc_id",
        "best.preference.doc_id AS keep_id",
        "group_size",
        "serial = best.serial AS kept",
        "text_sha256",
    )
    return decisions.union(
        digests.filter(~is_candidate).selectExpr(
            "doc_id", "doc_id", "1L", "true", "text_sha256"
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_bits: int = MAX_FILTER_BITS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns.

    Rows that the prefilter identifies as unique skip the shuffle.
    """
    hashed_df = store(
        documents.select(
            struct("*").alias("row"),
            _text_sha256().alias("text_sha256"),
            _dedup_sort_key().alias("preference"),
        )
    )
    is_candidate = _build_duplicate_prefilter(hashed_df, max_filter_bits)
    deduped_df = (
        hashed_df.filter(is_candidate)
        .groupBy("text_sha256")
        .agg(min_by("row", "preference").alias("row"))
    )
    return (
        hashed_df.filter(~is_candidate)
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )


def _text_sha256() -> Column:
    return sha2(regexp_replace(coalesce("text", lit("")), r"[\x20\x09-\x0D]", ""), 256)


def _dedup_sort_key() -> Column:
    negated_length = -zeroifnull(char_length("text"))
    return struct(
        negated_length.alias("shortness"), isnull("doc_id").alias("nameless"), "doc_id"
    )


def _build_duplicate_prefilter(df: DataFrame, max_filter_bits: int) -> Column:
    """Build a predicate that matches every row with a duplicate ``text_sha256``, with few false positives.

    The first pass adds all hashes to a counting Bloom filter and reduces each cell to one bit, set if its
    count exceeds one. In the second pass, a hash that maps to any unset bit is guaranteed to be unique.
    """
    filter_bits = max(
        6, min(max_filter_bits, (df.count() * _CELLS_PER_ROW).bit_length())
    )
    short_hash = xxhash64("text_sha256")

    def hash_to_cells(hashes: pa.Array) -> np.ndarray:
        return top_bits(
            mix64(
                hashes.to_numpy().view(np.uint64)[:, None]
                + np.arange(_NUM_HASHES, dtype=np.uint64)
            ),
            filter_bits,
        )

    def count_cell_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[SparseCounts]:
        return (
            np.unique(hash_to_cells(batch[0]), return_counts=True) for batch in batches
        )

    def build_bitmap(counts: np.ndarray) -> np.ndarray:
        return np.packbits(counts > 1, bitorder="little")

    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(
        sum_counters(df.select(short_hash), count_cell_hits, filter_bits, build_bitmap)
    )

    def might_be_duplicate(hashes: pa.Array) -> pa.Array:
        cells = hash_to_cells(hashes)
        return pa.array(
            (broadcast_bitmap.value[cells >> 3] >> (cells & 7) & 1).all(axis=1)
        )

    return apply_batch_udf(might_be_duplicate, "boolean", short_hash)
