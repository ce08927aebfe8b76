"""An exact set-similarity join that finds lines with an earlier match, without enumerating all matching pairs.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
and Sandes et al., "Bitmap Filter" (2017). Each prunes only pairs that can't reach the threshold.

- Prefix: under a global word order, two similar sets share one of their first few words.
- Length and position: from their first shared word on, both have enough words left for the required overlap.
- Bitmap: each word flips one of 128 bits, so two sets differ in at least as many words as bits.

A *posting* is an inverted-index entry: a set keyed by one word of its prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, posexplode, shiftright, struct

from farehouse.llm.batches import Columns, slice_by_size, map_batches
from farehouse.llm.frames import KEY_COLUMNS, skew_join, store
from farehouse.llm.words import (
    Words,
    hash_strings,
    lengths_to_offsets,
    positions_within_runs,
    top_bits,
)
from farehouse.runtime import (
    BROADCAST_LIMIT_BYTES,
    materialize_and_measure,
    size_in_bytes,
)

LINE_KEY = (*KEY_COLUMNS, "start", "end")
SET_KEY = ("set_hash", "size", "bits_0", "bits_1")
SET_SCHEMA = "set_hash long, size int, bits_0 long, bits_1 long, prefix array<int>"
LINE_SCHEMA = "id long, digest long, start int, end int"
MAX_SCAN_DISTANCE = 512

# A posting's ``order`` sort key packs its word, its set size capped at 16 bits, and a 16-bit tiebreaker.
_POSTING_COLUMNS = (*LINE_KEY, "size", "bits_0", "bits_1", "place", "order")
_LOW_BITS_MASK = 0xFFFF
_PACKED_COLUMN_PAIRS = {"start": "end", "size": "place"}
_CANDIDATE_SCHEMA = (
    f"{LINE_SCHEMA}, size int, bits_0 long, bits_1 long, place int, order long, "
    f"earlier struct<{LINE_SCHEMA}>, crowded boolean, open boolean"
)
_POSTING_BATCH_SIZE = 1 << 17
_POSTINGS_PER_PART = 1 << 12
_PAIR_BATCH_SIZE = 1 << 16
_NO_CANDIDATE = np.iinfo(np.int64).max


def compute_set_signatures(
    words: Words, frequencies: np.ndarray, threshold: Fraction
) -> Columns:
    """Compute the ``SET_SCHEMA`` columns for each text that has a word. Words are ordered by frequency, then hash."""
    vocabulary, codes = words.vocabulary
    hashes = hash_strings(vocabulary)
    order = np.argsort(hashes)
    order = order[
        np.argsort(
            frequencies[top_bits(hashes[order], len(frequencies).bit_length() - 1)],
            kind="stable",
        )
    ]
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))

    members = np.sort(words.owners << 32 | ranks[codes])
    members = members[np.diff(members, prepend=-1) > 0]
    sizes = np.bincount(members >> 32)
    sizes = sizes[sizes > 0]
    set_starts = lengths_to_offsets(sizes)[:-1]
    hashes = hashes[order][members & 0xFFFFFFFF]

    bit_masks = np.uint64(1) << (hashes & np.uint64(63))
    upper_bits = np.bitwise_xor.reduceat(
        bit_masks * (hashes >> np.uint64(6) & np.uint64(1)), set_starts
    )
    prefix_sizes = sizes + sizes * threshold.numerator // -threshold.denominator + 1
    prefixes = hashes[
        np.repeat(set_starts, prefix_sizes) + positions_within_runs(prefix_sizes)
    ].astype(np.int32)
    return {
        "set_hash": np.add.reduceat(hashes, set_starts).view(np.int64),
        "size": sizes,
        "bits_0": (np.bitwise_xor.reduceat(bit_masks, set_starts) ^ upper_bits).view(
            np.int64
        ),
        "bits_1": upper_bits.view(np.int64),
        "prefix": pa.ListArray.from_arrays(lengths_to_offsets(prefix_sizes), prefixes),
    }


def find_near_duplicate_lines(
    sets: DataFrame,
    threshold: Fraction,
    verify: Callable[[DataFrame], DataFrame],
    reach: int = MAX_SCAN_DISTANCE,
) -> DataFrame:
    """Return the lines of the distinct ``sets`` that are similar to an earlier line, possibly with duplicates.

    ``verify`` takes candidate pairs of a ``line`` and an ``earlier`` one, and returns the lines that truly match.

    One match is enough, so each posting first proposes only its best candidate among the ``reach``
    postings on either side. Postings are range-partitioned evenly, so a frequent word can span partitions.
    This resolves nearly all of a large near-duplicate cluster in linear time, and repeats while it
    does. Postings of unresolved lines that may have other candidates are then compared with all of them.
    """
    order = f"shiftleft(bigint(word), 32) + shiftleft(least(size, {_LOW_BITS_MASK}L), 16) + (set_hash & {_LOW_BITS_MASK})"
    exploded = sets.select("*", posexplode("prefix").alias("place", "word"))
    postings = exploded.withColumn("order", expr(order)).select(*_POSTING_COLUMNS)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return store(verify(store(pairs.distinct())))

    def resolve_candidates(candidates: DataFrame) -> DataFrame:
        return verify_pairs(
            candidates.filter("earlier IS NOT NULL").select(
                struct(*LINE_KEY).alias("line"), "earlier"
            )
        )

    candidates = store(_propose_candidates(postings, threshold, reach, complete=True))
    matched = resolved = resolve_candidates(candidates)
    while (
        candidates.filter("crowded").join(resolved, list(LINE_KEY), "left_semi").count()
        > reach**2
    ):
        candidates = store(
            _propose_candidates(
                _filter_unresolved_postings(candidates, resolved),
                threshold,
                reach,
                complete=False,
            )
        )
        resolved = resolve_candidates(candidates)
        matched = matched.union(resolved)
    return matched.union(
        verify_pairs(
            _find_all_candidates(
                _filter_unresolved_postings(candidates, resolved), postings, threshold
            )
        )
    )


def _filter_unresolved_postings(
    candidates: DataFrame, resolved: DataFrame
) -> DataFrame:
    return (
        candidates.filter("open")
        .join(resolved, list(LINE_KEY), "left_anti")
        .select(*_POSTING_COLUMNS)
    )


def _find_all_candidates(
    probes: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join each probe to the earlier postings that pass all filters. Both strategies spread hot keys across tasks."""

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        return df.withColumns(
            {"line": struct(*LINE_KEY), "word": shiftright("order", 32)}
        ).alias(alias)

    probes, metrics = materialize_and_measure(probes, size=size_in_bytes(probes.schema))
    if metrics["size"] <= BROADCAST_LIMIT_BYTES:
        joined = prepare_join_side(postings, "b").join(
            broadcast(prepare_join_side(probes, "a")), "word"
        )
    else:
        joined = skew_join(
            prepare_join_side(postings, "b"),
            prepare_join_side(probes, "a"),
            "word",
            "line",
            _POSTINGS_PER_PART,
        )
    num = threshold.numerator
    den = threshold.denominator
    hamming_distance = "bit_count(a.bits_0 ^ b.bits_0) + bit_count(a.bits_1 ^ b.bits_1)"
    return (
        joined.filter(
            f"least(a.size - a.place, b.size - b.place) * {num + den}L >= (a.size + b.size) * {num}L"
        )
        .filter(
            f"({hamming_distance}) * {num + den}L <= (a.size + b.size) * {den - num}L AND b.line < a.line"
        )
        .select("a.line", col("b.line").alias("earlier"))
    )


def _propose_candidates(
    postings: DataFrame, threshold: Fraction, reach: int, complete: bool
) -> DataFrame:
    """Return the postings that have an ``earlier`` candidate, or are ``open`` because others may exist.

    If ``complete`` is false, ``postings`` is only a subset, so every posting is marked open.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in _stretches(batches):
            best_rows, candidate_counts, is_truncated = _find_best_candidates(
                chunk, threshold, reach
            )
            is_open = is_truncated | (candidate_counts > 1) | (not complete)
            rows = np.flatnonzero(is_open | (candidate_counts > 0))
            earlier = [chunk[name][best_rows[rows]] for name in LINE_KEY]
            yield {
                **{name: values[rows] for name, values in chunk.items()},
                "earlier": pa.StructArray.from_arrays(
                    earlier, LINE_KEY, mask=pa.array(candidate_counts[rows] == 0)
                ),
                "crowded": is_truncated[rows],
                "open": is_open[rows],
            }

    # Spark sorts on a single numeric key in linear time. Pack column pairs, as each column costs eight bytes per row.
    packed_exprs = [
        f"shiftleft(bigint({high}), 32) + {low} AS {high}"
        for high, low in _PACKED_COLUMN_PAIRS.items()
    ]
    packed = postings.selectExpr(
        *KEY_COLUMNS, "bits_0", "bits_1", "order", *packed_exprs
    )
    return map_batches(
        packed.repartitionByRange("order").sortWithinPartitions("order"),
        scan_partition,
        _CANDIDATE_SCHEMA,
    )


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for first in batches:
        buffered = [first]
        while (
            sum(map(len, buffered)) < _POSTING_BATCH_SIZE
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        columns = {
            name: np.concatenate([batch[name].to_numpy() for batch in buffered])
            for name in first.schema.names
        }
        for high, low in _PACKED_COLUMN_PAIRS.items():
            columns[high], columns[low] = (columns[high] >> 32).astype(
                np.int32
            ), columns[high].astype(np.int32)
        yield columns


def _find_best_candidates(
    postings: dict[str, np.ndarray], threshold: Fraction, reach: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting's best earlier candidate, its candidate count, and whether its scan may be truncated.

    ``postings`` must be sorted by word and size. Only candidates that pass the filters are counted.
    """
    num = threshold.numerator
    den = threshold.denominator
    word = postings["order"] >> 32
    size = postings["size"].astype(np.int64)
    bitmaps = [postings[name].view(np.uint64) for name in ("bits_0", "bits_1")]
    rows = np.arange(len(word))
    max_candidate_size = (size - postings["place"]) * (num + den) // num - size
    last_order = (
        (word << 32)
        + (np.minimum(max_candidate_size, _LOW_BITS_MASK) << 16)
        + _LOW_BITS_MASK
    )
    stops = np.maximum(
        np.searchsorted(postings["order"], last_order, "right"), rows + 1
    )
    scan_counts = np.minimum(stops - rows - 1, reach)

    is_truncated = rows < np.maximum.accumulate(
        np.where(rows + 1 + scan_counts < stops, stops, 0)
    )
    is_truncated |= (word == word[0]) | (word == word[-1])

    best = np.full(len(rows), _NO_CANDIDATE)
    candidate_counts = np.zeros(len(rows), np.int64)
    for chunk in slice_by_size(scan_counts, _PAIR_BATCH_SIZE):
        a = np.repeat(rows[chunk], scan_counts[chunk])
        b = a + 1 + positions_within_runs(scan_counts[chunk])
        hamming_distance = sum(
            np.bitwise_count(bits[a] ^ bits[b]) for bits in bitmaps
        ).astype(np.int64)
        passed = hamming_distance * (num + den) <= (size[a] + size[b]) * (den - num)
        passed &= size[a] <= max_candidate_size[b]
        a, b, hamming_distance = a[passed], b[passed], hamming_distance[passed]
        a_is_earlier = np.zeros(len(a), bool)
        for values in (postings[name] for name in reversed(LINE_KEY)):
            a_is_earlier = np.where(
                values[a] == values[b], a_is_earlier, values[a] < values[b]
            )
        later = np.where(a_is_earlier, b, a)
        np.minimum.at(best, later, hamming_distance << 32 | (a + b - later))
        np.add.at(candidate_counts, later, 1)
    return (
        np.where(candidate_counts > 0, best & 0xFFFFFFFF, 0),
        candidate_counts,
        is_truncated,
    )
