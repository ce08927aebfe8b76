"""Line-level deduplication that removes exact and near duplicates of earlier lines."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    char_length,
    col,
    collect_set,
    concat,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from farehouse.llm.batches import Columns, iter_chunks, map_chunks, apply_batch_udf
from farehouse.llm.counters import SparseCounts, sum_counters
from farehouse.llm.frames import (
    KEY_COLUMNS,
    apply_decisions,
    slice_bytes,
    select_distinct_texts,
    store,
    encode_utf8,
    remove_spans,
)
from farehouse.llm.set_join import (
    LINE_KEY,
    LINE_SCHEMA,
    MAX_SCAN_DISTANCE,
    SET_KEY,
    SET_SCHEMA,
    compute_set_signatures,
    find_near_duplicate_lines,
)
from farehouse.llm.words import Words, lengths_to_offsets, top_bits

THRESHOLD = 0.8
COUNTER_BITS = 23


def remove_repeated_lines(
    documents: DataFrame,
    threshold: float = THRESHOLD,
    counter_bits: int = COUNTER_BITS,
    reach: int = MAX_SCAN_DISTANCE,
) -> DataFrame:
    """Remove duplicate lines from each row's ``text`` and record the number removed in ``removed_lines``.

    Text is split on line feeds, and lines are compared as sets of ASCII-lowercased words. A line is removed
    if its Jaccard similarity to any earlier line in the same or an earlier document is at least ``threshold``,
    even if that earlier line is also removed. The result is exact. Lines without words are always kept.

    Null text stays null, and text with all lines removed becomes empty. Rows with the same id and text
    are treated as one document: they are not deduplicated against each other and get the same result.

    Words are ordered by corpus frequency, stored in ``2 ** counter_bits`` one-byte hashed counters.
    Neither ``counter_bits`` nor ``reach`` (see ``find_near_duplicate_lines``) affects the result.
    """
    ratio = Fraction(threshold).limit_denominator(10**6)
    if not 0 < ratio <= 1 or reach < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the reach positive."
        )
    texts = select_distinct_texts(documents)
    log_frequencies = documents.sparkSession.sparkContext.broadcast(
        _compute_log_frequencies(texts, counter_bits)
    )
    lines = store(
        map_chunks(
            texts,
            lambda chunk: _lines(chunk, log_frequencies.value, ratio),
            f"{LINE_SCHEMA}, {SET_SCHEMA}",
        )
    )

    first_occurrence = min_by(struct(*LINE_KEY, "prefix"), struct(*LINE_KEY)).alias(
        "first"
    )
    distinct_sets = store(
        lines.groupBy(*SET_KEY).agg(first_occurrence).select(*SET_KEY, "first.*")
    )
    exact_duplicates = lines.select(*LINE_KEY).join(
        distinct_sets, list(LINE_KEY), "left_anti"
    )
    near_duplicates = find_near_duplicate_lines(
        distinct_sets, ratio, lambda pairs: _verified(pairs, texts, ratio), reach
    )

    span = struct("start", (col("end") + 1).alias("end"))
    removal_spans = (
        exact_duplicates.union(near_duplicates)
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_set(span)).alias("spans"))
    )
    return apply_decisions(
        documents,
        store(removal_spans),
        lambda decision: _remove_lines(decision["spans"]),
    )


def _compute_log_frequencies(texts: DataFrame, counter_bits: int) -> np.ndarray:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[SparseCounts]:
        counts = np.zeros(1 << counter_bits, np.int64)
        for chunk in iter_chunks(batches):
            words = Words([text.lower() for text in chunk["text"].to_pylist()])
            np.add.at(counts, top_bits(words.hashes(), counter_bits), 1)
        nonzero_indices = np.flatnonzero(counts)
        yield nonzero_indices, counts[nonzero_indices]

    return sum_counters(
        texts.select("text"),
        count_words,
        counter_bits,
        lambda counts: (4 * np.log2(counts + 1)).astype(np.uint8),
    )


def _lines(
    chunk: pa.RecordBatch, log_frequencies: np.ndarray, threshold: Fraction
) -> Columns:
    lines_by_doc = [text.lower().split(b"\n") for text in chunk["text"].to_pylist()]
    lines = [line for doc_lines in lines_by_doc for line in doc_lines]
    line_counts, lengths = (
        np.fromiter(map(len, parts), np.int64) for parts in (lines_by_doc, lines)
    )
    doc_indices = np.repeat(np.arange(len(chunk)), line_counts)
    starts = lengths_to_offsets(lengths + 1)[:-1]
    starts = starts - starts[lengths_to_offsets(line_counts)[doc_indices]]
    words = Words(lines)
    has_words = words.counts > 0
    return {
        **{name: chunk[name].take(doc_indices[has_words]) for name in KEY_COLUMNS},
        "start": starts[has_words],
        "end": (starts + lengths)[has_words],
        **compute_set_signatures(words, log_frequencies, threshold),
    }


def _verified(pairs: DataFrame, texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify candidate pairs against the source text and return the ``line`` of each that meets ``threshold``."""

    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        word_sets = (
            map(set, map(bytes.split, map(bytes.lower, lines.to_pylist())))
            for lines in (left, right)
        )
        return pa.array(
            [
                len(a & b) >= threshold * len(a | b)
                for a, b in zip(*word_sets, strict=True)
            ],
            pa.bool_(),
        )

    line_text = slice_bytes("text", col("start"), col("end"))
    return (
        pairs.select("*", inline(array("line", "earlier")))
        .join(texts, list(KEY_COLUMNS))
        .select("line", "earlier", line_text.alias("wording"))
        .groupBy("line", "earlier")
        .agg(F.min("wording").alias("this"), F.max("wording").alias("that"))
        .filter(apply_batch_udf(is_similar, "boolean", "this", "that"))
        .select("line.*")
    )


def _remove_lines(spans: Column) -> dict[str, Column]:
    terminated_text = remove_spans(concat(encode_utf8(), lit(b"\n")), spans)
    text = transform(
        array(terminated_text), lambda value: F.left(value, char_length(value) - 1)
    )[0]
    return {
        "text": when(spans.isNull(), col("text")).otherwise(text),
        "removed_lines": zeroifnull(array_size(spans)).cast("long"),
    }
