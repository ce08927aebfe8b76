"""Hashed counter tables aggregated over all rows. Their size is fixed up front, so they can be broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.llm.batches import Columns, map_batches

SparseCounts = tuple[np.ndarray, np.ndarray]

_MAX_BUFFERED_CELLS = 1 << 20
_MIN_STRIPE_BITS, _MAX_STRIPE_BITS = 6, 20


def sum_counters(
    df: DataFrame,
    count_partition: Callable[[Iterator[pa.RecordBatch]], Iterable[SparseCounts]],
    bits: int,
    summarize: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the sparse counts that ``count_partition`` yields for each partition into ``2 ** bits`` counters.

    Tasks shuffle only the cells they updated. The table is split into stripes that are summed across the
    cluster, and ``summarize`` reduces each stripe before the stripes are collected and concatenated.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stripe_width = 1 << int(
        np.clip(
            bits - num_partitions.bit_length() - 1, _MIN_STRIPE_BITS, _MAX_STRIPE_BITS
        )
    )

    def emit_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for cells, counts in _combine_counts(count_partition(batches)):
            stripes, starts = np.unique(cells // stripe_width, return_index=True)
            yield {
                "stripe": stripes,
                "cells": [
                    part.tobytes()
                    for part in np.split(
                        (cells % stripe_width).astype(np.int32), starts
                    )[1:]
                ],
                "amounts": [part.tobytes() for part in np.split(counts, starts)[1:]],
            }

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for stripe, stripe_rows in groupby(rows, itemgetter("stripe")):
            sums = np.zeros(stripe_width, np.int64)
            for row in stripe_rows:
                sums[np.frombuffer(row["cells"], np.int32)] += np.frombuffer(
                    row["amounts"], np.int64
                )
            yield {"stripe": [stripe], "summary": [summarize(sums).tobytes()]}

    partials = map_batches(
        df, emit_partial_counts, "stripe int, cells binary, amounts binary"
    )
    summaries = map_batches(
        partials.repartition("stripe").sortWithinPartitions("stripe"),
        sum_stripes,
        "stripe int, summary binary",
    )
    table = np.tile(
        summarize(np.zeros(stripe_width, np.int64)), ((1 << bits) // stripe_width, 1)
    )
    for stripe, summary in summaries.collect():
        table[stripe] = np.frombuffer(summary, table.dtype)
    return table.ravel()


def _combine_counts(partials: Iterable[SparseCounts]) -> Iterator[SparseCounts]:
    """Pre-aggregate partial counts into fewer size-bounded batches, each with sorted, distinct cells."""
    buffer: list[SparseCounts] = []
    for partial in partials:
        buffer.append(partial)
        if sum(len(cells) for cells, _ in buffer) > _MAX_BUFFERED_CELLS:
            buffer = [_sum_by_cell(buffer)]
            if len(buffer[0][0]) > _MAX_BUFFERED_CELLS // 2:
                yield buffer.pop()
    if buffer:
        yield _sum_by_cell(buffer)


def _sum_by_cell(partials: list[SparseCounts]) -> SparseCounts:
    cells, counts = map(np.concatenate, zip(*partials, strict=True))
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, counts).astype(np.int64)
