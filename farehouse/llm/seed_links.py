"""Link seeds to their first occurrences and group the links into excerpt requests.

A corpus has far more seeds than documents, so sorting and aggregating them row by row is expensive. Instead, Spark
hash-partitions them into buckets, whose number scales with the corpus, and each bucket is reduced with NumPy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, struct

from farehouse.llm.batches import Columns, iter_chunks, map_batches
from farehouse.llm.frames import KEY_COLUMNS, store
from farehouse.llm.partners import context_words
from farehouse.llm.words import run_bounds

Arrays = dict[str, np.ndarray]

_CHUNKS_PER_BATCH = 4
_SEED_BUCKET_BYTES = 8 << 20
_LINK_BUCKET_BYTES = 2 << 20
_MIN_SEED_BUCKETS, _MIN_LINK_BUCKETS = 32, 64
_POSITION_BITS = 32
_OCCURRENCE_COLUMNS = [*KEY_COLUMNS, "place", "context_start", "context_end"]
_PACKED_SCHEMA = (
    "bucket long, seed array<long>, id array<long>, digest array<long>, place array<int>, "
    "context_start array<int>, context_end array<int>, follows array<boolean>, followed array<boolean>"
)
_LINK_SCHEMA = (
    "seed long, id long, digest long, place int, follows boolean, followed boolean, "
    "first_id long, first_digest long, first_place int, first_context_start int, first_context_end int"
)
_EXCERPT_REQUEST_SCHEMA = (
    "id long, digest long, source_id long, source_digest long, start int, end int, "
    "places array<int>, source_places array<int>"
)


def link_to_first_occurrences(
    texts: DataFrame,
    extract_seeds: Callable[[pa.RecordBatch], Arrays],
    total_bytes: int,
) -> DataFrame:
    """Return each seed that first occurs in an earlier document, with that occurrence in the ``first`` struct.

    To avoid skew from frequent seeds, only a seed's first occurrence in each batch of chunks is shuffled to the
    seed's bucket and linked there. The rest are partitioned by document, then joined to the global first occurrence.
    """
    num_buckets = max(_MIN_SEED_BUCKETS, total_bytes // _SEED_BUCKET_BYTES)

    def pack_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seeds = map(extract_seeds, iter_chunks(batches))
        while chunks := list(islice(seeds, _CHUNKS_PER_BATCH)):
            yield _pack_occurrences(
                {
                    name: np.concatenate([chunk[name] for chunk in chunks])
                    for name in chunks[0]
                },
                num_buckets,
            )

    bucket_links = store(
        map_batches(texts, pack_seeds, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_link_within_bucket, _LINK_SCHEMA)
    )
    first = struct(
        *(col(f"first_{name}").alias(name) for name in _OCCURRENCE_COLUMNS)
    ).alias("first")
    first_occurrences = (
        bucket_links.filter("followed").drop(*KEY_COLUMNS, "place").hint("shuffle_hash")
    )
    repeat_links = (
        bucket_links.filter("follows")
        .select("seed", *KEY_COLUMNS, "place")
        .join(first_occurrences, "seed")
    )
    links = (
        bucket_links.filter("NOT follows")
        .select(*KEY_COLUMNS, "place", first)
        .union(repeat_links.select(*KEY_COLUMNS, "place", first))
    )
    return links.filter("first.id != id OR first.digest != digest")


def build_excerpt_requests(
    links: DataFrame, min_words: int, min_spread: int, total_bytes: int
) -> DataFrame:
    """Group each document's seed links by the excerpt of an earlier document that they point to.

    A link is retained if it and the other links within ``min_words`` words of it span at least ``min_spread`` words.
    """
    bucket = pmod(
        "digest", lit(max(_MIN_LINK_BUCKETS, total_bytes // _LINK_BUCKET_BYTES))
    )
    source_columns = [
        col("first")[name].alias(f"source_{name}") for name in _OCCURRENCE_COLUMNS
    ]

    def build_requests(table: pa.Table) -> pa.Table:
        columns = {name: table[name].to_numpy() for name in table.column_names}
        return _group_links_by_excerpt(
            _filter_links_by_spread(columns, min_words, min_spread), min_words
        )

    return (
        links.select(bucket.alias("bucket"), *KEY_COLUMNS, "place", *source_columns)
        .groupBy("bucket")
        .applyInArrow(build_requests, _EXCERPT_REQUEST_SCHEMA)
    )


def _pack_occurrences(seeds: Arrays, num_buckets: int) -> Columns:
    """Pack seed occurrences into one row of arrays per bucket.

    For a seed that repeats within the batch, ``followed`` marks the first occurrence and ``follows`` marks the rest.
    """
    repeat_rows, first_rows = _find_repeated_seeds(seeds, np.arange(len(seeds["seed"])))
    is_repeat, has_repeats = np.zeros((2, len(seeds["seed"])), bool)
    is_repeat[repeat_rows] = has_repeats[first_rows] = True
    hashes = np.where(is_repeat, seeds["digest"], seeds["seed"]).view(np.uint64)
    bucket = ((hashes >> 32) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bounds = run_bounds(bucket[order])
    columns = _take_rows(seeds | {"follows": is_repeat, "followed": has_repeats}, order)
    list_columns = {
        name: pa.ListArray.from_arrays(bounds, values)
        for name, values in columns.items()
    }
    return {"bucket": bucket[order[bounds[:-1]]], **list_columns}


def _link_within_bucket(bucket: pa.Table) -> pa.Table:
    """Link the seeds in one bucket to their first occurrences.

    Also emits both sides of the later join: the unlinked ``follows`` rows and the first occurrence of each
    ``followed`` seed.
    """
    seeds = {
        name: bucket[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        for name in ("seed", *_OCCURRENCE_COLUMNS, "follows", "followed")
    }
    is_repeat = seeds["follows"]
    later_rows, first_rows = _find_repeated_seeds(seeds, np.flatnonzero(~is_repeat))
    first_by_row = np.arange(len(is_repeat))
    has_repeats = np.zeros(len(is_repeat), bool)
    first_by_row[later_rows] = first_rows
    has_repeats[first_by_row[seeds["followed"]]] = True
    rows = np.flatnonzero(
        is_repeat | has_repeats | (first_by_row != np.arange(len(is_repeat)))
    )
    return pa.table(
        {
            "seed": pa.array(
                seeds["seed"][rows], mask=~(is_repeat | has_repeats)[rows]
            ),
            **{name: seeds[name][rows] for name in (*KEY_COLUMNS, "place", "follows")},
            "followed": has_repeats[rows],
            **{
                f"first_{name}": pa.array(
                    seeds[name][first_by_row[rows]], mask=is_repeat[rows]
                )
                for name in _OCCURRENCE_COLUMNS
            },
        }
    )


def _find_repeated_seeds(
    seeds: Arrays, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``rows`` whose seed occurs earlier among them, and the row of each one's first occurrence."""
    rows = rows[np.argsort(seeds["seed"][rows])]
    group_sizes = np.diff(run_bounds(seeds["seed"][rows]))
    rows = rows[np.repeat(group_sizes > 1, group_sizes)]
    group_sizes = group_sizes[group_sizes > 1]
    candidates, candidate_counts = rows, group_sizes
    for name in (*KEY_COLUMNS, "place"):
        values = seeds[name][candidates]
        starts = np.cumsum(candidate_counts) - candidate_counts
        is_min = values == np.repeat(
            np.minimum.reduceat(values, starts), candidate_counts
        )
        candidates = candidates[is_min]
        candidate_counts = np.add.reduceat(is_min, starts)
    first_rows = np.repeat(candidates, group_sizes)
    return rows[rows != first_rows], first_rows[rows != first_rows]


def _filter_links_by_spread(links: Arrays, min_words: int, min_spread: int) -> Arrays:
    """Return the links that meet ``min_spread``, sorted by document and position, with a ``document`` index added."""
    order = np.lexsort([links[name] for name in ("place", *KEY_COLUMNS)])
    doc_indices = _bounds_to_run_ids(
        run_bounds(*(links[name][order] for name in KEY_COLUMNS))
    )
    positions = doc_indices << _POSITION_BITS | links["place"][order]
    spread = (
        positions[positions.searchsorted(positions + min_words, "right") - 1]
        - positions[positions.searchsorted(positions - min_words)]
    )
    meets_spread = spread >= min_spread
    return _take_rows(links, order[meets_spread]) | {
        "document": doc_indices[meets_spread]
    }


def _group_links_by_excerpt(links: Arrays, min_words: int) -> pa.Table:
    """Merge a document's links whose contexts overlap in the same source into one row, sorting seeds by position."""
    group_keys = ("source_digest", "source_id", "document")
    links = _take_rows(
        links, np.lexsort([links[name] for name in ("source_place", *group_keys)])
    )
    starts = links["source_context_start"]
    ends = links["source_context_end"]
    bounds = run_bounds(
        *(links[name] for name in group_keys), np.cumsum(starts > np.roll(ends, 1))
    )
    excerpt_ids = _bounds_to_run_ids(bounds)
    first_rows = bounds[:-1]
    word_offsets = np.maximum(
        links["source_place"][first_rows] - context_words(min_words), 0
    )
    order = np.argsort(excerpt_ids << _POSITION_BITS | links["place"], kind="stable")
    return pa.table(
        {
            **{
                name: links[name][first_rows]
                for name in (*KEY_COLUMNS, "source_id", "source_digest")
            },
            "start": starts[first_rows],
            "end": ends[bounds[1:] - 1],
            "places": pa.ListArray.from_arrays(bounds, links["place"][order]),
            "source_places": pa.ListArray.from_arrays(
                bounds, links["source_place"][order] - word_offsets[excerpt_ids]
            ),
        }
    )


def _bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _take_rows(columns: Arrays, rows: np.ndarray) -> Arrays:
    return {name: values[rows] for name, values in columns.items()}
