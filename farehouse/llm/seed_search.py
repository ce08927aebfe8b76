"""Compare every seed in the remaining text with all its occurrences in earlier documents.

1. Every shingle of every document is a seed. Seeds are shuffled as packed arrays, since one row per seed would
   cost many times more, and are filtered to those that a later document shares with an earlier one.
2. A seed's origin is its first occurrence in the corpus. Nearby seeds in a document with the same origin, such as
   those of boilerplate or of a repeated word, form a segment and share one sketch of the surrounding words.
3. Segments are grouped by origin, and each seed probes earlier ones until one aligns or none is left; see
   ``partners``. A skewed origin is split into blocks, and each block pair is compared independently.

Seeds and sketches can be larger than the texts, so they are shuffled in passes, each freed before the next.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from farehouse.llm.batches import Columns, slice_by_size, map_chunks
from farehouse.llm.frames import KEY_COLUMNS, add_group_row_number, store
from farehouse.llm.partners import (
    SKETCH_BATCH_SIZE,
    SEGMENT_BITS,
    SEGMENT_WORDS,
    PassageCriteria,
    Segments,
    context_words,
)
from farehouse.llm.words import (
    Words,
    binary_array,
    bytes_and_offsets,
    hash_ngrams,
    lengths_to_offsets,
    positions_within_runs,
    run_bounds,
)
from farehouse.runtime import broadcast_if_small

_SEED_ROUNDS = 2
_CHUNK_BYTES = 2 << 20
_BUCKET_BYTES = 4 << 20
_MIN_BUCKETS = 32
_MIN_TURN_BYTES = 64 << 20
_MIN_PART_STRETCHES = 2048
_MAX_PART_STRETCHES = 32768
_SERIAL_SHIFT = 31
_SEED_ENTRY_DTYPE = np.dtype([("seed", "<u4"), ("spot", "<i8")])
_EXCERPT_COLUMNS = ["place", "context_start", "context_end"]
_BLOCK_PAIR_COLUMNS = ["bucket", "meeting", "side", "facing"]
_CHUNK_SCHEMA = (
    "id long, digest long, serial long, bucket long, meeting long, side long, facing long, start int, "
    "place array<int>, context_start array<int>, context_end array<int>, "
    "probing array<boolean>, offered array<boolean>, sketch binary"
)
_FIRST_OCCURRENCE_TYPE = (
    "struct<id long, digest long, place int, context_start int, context_end int>"
)
_LINK_SCHEMA = f"id long, digest long, place int, first {_FIRST_OCCURRENCE_TYPE}"


def link_remaining_seeds(
    texts: DataFrame,
    sizes: DataFrame,
    removed_spans: DataFrame,
    min_words: int,
    min_identity: float,
    seed_words: int,
) -> DataFrame:
    """Return each seed outside ``removed_spans`` that aligns with an earlier occurrence, given as ``first``.

    ``sizes`` is a materialized DataFrame with the ``size`` of each text.
    """
    doc_index = add_group_row_number(
        sizes.withColumn("corpus", lit(0)), "corpus", KEY_COLUMNS, "serial"
    )
    doc_index = store(doc_index.join(removed_spans, list(KEY_COLUMNS), "left"))
    total_bytes = doc_index.agg(F.sum("size")).first()[0] or 0
    search = _SeedSearch(
        min_words,
        min_identity,
        seed_words,
        max(_MIN_BUCKETS, total_bytes // _BUCKET_BYTES),
    )
    indexed_texts = texts.join(
        doc_index.select(*KEY_COLUMNS, "serial", "spans").hint("shuffle_hash"),
        list(KEY_COLUMNS),
    )

    def find_shared_seeds(turn: int) -> DataFrame:
        packed = map_chunks(
            indexed_texts,
            partial(search.pack, turn=turn),
            "bucket long, entries binary",
            _CHUNK_BYTES,
        )
        return _map_buckets(packed, search.shared, "serial long, mark int, origin long")

    seeds = _materialize_in_passes(find_shared_seeds, _SEED_ROUNDS).withColumn(
        "bucket", col("serial") % search.buckets
    )
    segments = seeds.groupBy("bucket").applyInArrow(
        _stretches, "serial long, origin long, marks array<int>"
    )
    replicated = _replicate_to_block_pairs(store(segments))
    row_count = replicated.count()
    replicated = replicated.withColumn(
        "bucket",
        pmod("meeting", lit(max(_MIN_BUCKETS, row_count // SKETCH_BATCH_SIZE))),
    )
    num_passes = 1 + row_count * 2 * search.sketch_words // max(
        _MIN_TURN_BYTES, total_bytes * 2 // 3
    )

    def find_links(turn: int) -> DataFrame:
        pass_segments = replicated.filter(col("bucket") % num_passes == turn)
        requests = pass_segments.groupBy("serial").agg(
            collect_list(struct("marks", *_BLOCK_PAIR_COLUMNS)).alias("stretches")
        )
        requests = requests.join(
            doc_index.select(*KEY_COLUMNS, "serial"), "serial"
        ).hint("shuffle_hash")
        return _map_buckets(
            map_chunks(
                texts.join(requests, list(KEY_COLUMNS)), search.sketch, _CHUNK_SCHEMA
            ),
            search.link,
            _LINK_SCHEMA,
        )

    return (
        _materialize_in_passes(find_links, num_passes)
        .groupBy(*KEY_COLUMNS, "place")
        .agg(F.min("first").alias("first"))
    )


@dataclass(frozen=True)
class _SeedSearch(PassageCriteria):
    """Executor-side search steps. A seed's ``mark`` is twice its word position, plus one if it is a probe."""

    buckets: int

    def pack(self, batch: pa.RecordBatch, turn: int) -> Columns:
        """Pack the seed hashes, document serial numbers and marks of each bucket in pass ``turn``."""
        words = Words([text.lower() for text in batch["text"].to_pylist()])
        is_remaining = np.ones(len(words.lengths), bool)
        for (first, last), spans in zip(
            pairwise(words.bounds), batch["spans"].to_pylist(), strict=True
        ):
            for span in spans or ():
                start, end = first + words.starts[first:last].searchsorted(
                    [span["start"], span["end"]]
                )
                is_remaining[start:end] = False
        seeds = hash_ngrams(words.hashes(), self.seed_words)
        buckets = ((seeds >> 32) * self.buckets >> 32).astype(
            np.min_scalar_type(self.buckets)
        )
        ends = np.where(
            words.counts >= self.least_matched,
            words.bounds[1:] - self.seed_words + 1,
            0,
        )
        selected = np.flatnonzero(buckets % _SEED_ROUNDS == turn)
        selected = selected[selected < ends[words.owners[selected]]]
        doc_indices = words.owners[selected]
        remaining_cumsum = lengths_to_offsets(is_remaining)
        marks = selected - words.bounds[doc_indices] << 1 | (
            remaining_cumsum[selected + self.seed_words] > remaining_cumsum[selected]
        )
        order, entries = np.argsort(buckets[selected], kind="stable"), np.empty(
            len(selected), _SEED_ENTRY_DTYPE
        )
        entries["seed"] = seeds[selected][order]
        entries["spot"] = (
            batch["serial"].to_numpy()[doc_indices] << _SERIAL_SHIFT | marks
        )[order]
        buckets, entries = buckets[selected][order], entries.view(np.uint8).reshape(
            -1, _SEED_ENTRY_DTYPE.itemsize
        )
        bounds = run_bounds(buckets)
        # Transpose into byte planes so that serial numbers and positions compress well.
        return {
            "bucket": buckets[bounds[:-1]],
            "entries": [entries[a:b].T.tobytes() for a, b in pairwise(bounds)],
        }

    def shared(self, bucket: pa.Table) -> pa.Table:
        """Return the probe seeds that occur in an earlier document, along with those earlier occurrences.

        Seeds whose truncated hashes collide are grouped together and distinguished later by their sketches.
        """
        planes = [
            np.frombuffer(packed, np.uint8).reshape(_SEED_ENTRY_DTYPE.itemsize, -1)
            for packed in bucket["entries"].to_pylist()
        ]
        entries = (
            np.ascontiguousarray(np.hstack(planes).T).view(_SEED_ENTRY_DTYPE).ravel()
        )
        keys = np.sort(
            entries["seed"].astype(np.uint64) << 32
            | np.arange(len(entries), dtype=np.uint64)
        )
        same_hash = np.pad(keys[1:] >> 32 == keys[:-1] >> 32, 1)
        keys = keys[same_hash[1:] | same_hash[:-1]]
        locations = entries["spot"][keys.astype(np.uint32)]
        bounds = run_bounds(keys >> 32)
        serials = locations >> _SERIAL_SHIFT
        marks = (locations & (1 << _SERIAL_SHIFT) - 1).astype(np.int32)
        starts, sizes = bounds[:-1], np.diff(bounds)
        origins = np.repeat(np.minimum.reduceat(locations, starts), sizes)
        is_probe = (marks & 1 > 0) & (serials > origins >> _SERIAL_SHIFT)
        keep_mask = is_probe | (
            serials < np.repeat(np.maximum.reduceat(serials * is_probe, starts), sizes)
        )
        marks = marks[keep_mask] & ~1 | is_probe[keep_mask]
        return pa.table(
            {
                "serial": serials[keep_mask],
                "mark": marks,
                "origin": origins[keep_mask] >> SEGMENT_BITS + 1,
            }
        )

    def sketch(self, batch: pa.RecordBatch) -> Columns:
        """Build each segment's sketch: a 16-bit hash per surrounding word, zero-padded past the document's ends."""
        words = Words([text.lower() for text in batch["text"].to_pylist()])
        padded_hashes = np.zeros(
            len(words.lengths) + len(batch) * self.reach + self.sketch_words, np.uint16
        )
        padded_hashes[
            np.arange(len(words.lengths)) + (words.owners + 1) * self.reach
        ] = (words.hashes() % 0xFFFF + 1)
        segments = batch["stretches"].flatten()
        doc_indices = np.repeat(
            np.arange(len(batch)), batch["stretches"].value_lengths().to_numpy()
        )
        marks = segments.field("marks")
        marks, sizes = marks.flatten().to_numpy(), marks.value_lengths().to_numpy()
        bounds = lengths_to_offsets(sizes)
        seed_indices = np.repeat(words.bounds[doc_indices], sizes) + (marks >> 1)
        positions = seed_indices + np.repeat(doc_indices + 1, sizes) * self.reach
        first = positions[bounds[:-1]]
        last = positions[bounds[1:] - 1]
        sketches = sliding_window_view(padded_hashes, self.sketch_words)[
            first - self.reach
        ]
        sketches *= (
            np.arange(self.sketch_words)
            < (last - first + 2 * self.reach + self.seed_words)[:, None]
        )

        # Skip candidates inside a periodic run: anything that aligns with them also aligns with one of its ends.
        shingles = sliding_window_view(padded_hashes, self.seed_words)
        is_candidate = np.ones(len(marks), bool)
        seeds = shingles[positions]
        for period in range(1, min(self.seed_words, self.reach) + 1):
            is_candidate &= (
                (shingles[positions - period] != seeds)
                | (shingles[positions + period] != seeds)
            ).any(axis=1)
        seed_columns = {
            **excerpt_ranges(words, seed_indices, self.min_words),
            "probing": marks & 1 > 0,
            "offered": is_candidate,
        }
        offsets = np.arange(len(sketches) + 1) * sketches[0].nbytes
        return {
            **{
                name: batch[name].take(doc_indices) for name in [*KEY_COLUMNS, "serial"]
            },
            **{name: segments.field(name) for name in _BLOCK_PAIR_COLUMNS},
            **{
                name: pa.ListArray.from_arrays(bounds, values)
                for name, values in seed_columns.items()
            },
            "start": marks[bounds[:-1]] >> 1,
            "sketch": binary_array(sketches.ravel().view(np.uint8), offsets).cast(
                pa.binary()
            ),
        }

    def link(self, bucket: pa.Table) -> pa.Table:
        """Link each probe seed to one earlier seed that it aligns with, in every block pair that has one."""
        bucket = bucket.sort_by(
            [(name, "ascending") for name in ("meeting", "serial", "start")]
        )
        bounds = run_bounds(bucket["meeting"].to_numpy())
        chunks = slice_by_size(np.diff(bounds), SKETCH_BATCH_SIZE)
        return pa.concat_tables(
            self._links(bucket[bounds[chunk.start] : bounds[chunk.stop]])
            for chunk in chunks
        )

    def _links(self, block_pairs: pa.Table) -> pa.Table:
        columns = {
            name: block_pairs[name].combine_chunks()
            for name in block_pairs.column_names
        }
        block_pair, serial, start, side, opposite_side = (
            columns[name].to_numpy()
            for name in ("meeting", "serial", "start", "side", "facing")
        )
        rows = np.repeat(
            np.arange(len(block_pairs)), columns["place"].value_lengths().to_numpy()
        )
        flat_indices = (
            rows * SEGMENT_WORDS + columns["place"].flatten().to_numpy() - start[rows]
        )
        role_masks = np.zeros((2, len(block_pairs), SEGMENT_WORDS), bool)
        for mask, name in zip(role_masks, ("probing", "offered"), strict=True):
            mask.ravel()[flat_indices] = (
                columns[name].flatten().to_numpy(zero_copy_only=False)
            )
        data, _ = bytes_and_offsets(columns["sketch"].cast(pa.large_binary()))
        doc_bounds = run_bounds(block_pair, serial)
        doc_start_rows = np.repeat(doc_bounds[:-1], np.diff(doc_bounds))
        segments = Segments(
            self,
            data.view(np.uint16).reshape(len(block_pairs), -1),
            *role_masks,
            side,
            opposite_side,
            doc_start_rows,
        )
        pairs = np.array([*segments.pairs()], np.int64).reshape(-1, 4).T

        def build_seed_records(
            rows: np.ndarray, positions: np.ndarray
        ) -> pa.RecordBatch:
            seeds = flat_indices.searchsorted(rows * SEGMENT_WORDS + positions)
            excerpt = {
                name: columns[name].flatten().take(seeds) for name in _EXCERPT_COLUMNS
            }
            return pa.record_batch(
                {name: columns[name].take(rows) for name in KEY_COLUMNS} | excerpt
            )

        later = build_seed_records(*pairs[:2])
        earlier = build_seed_records(*pairs[2:])
        return pa.table(
            later.select([*KEY_COLUMNS, "place"]).append_column(
                "first", earlier.to_struct_array()
            )
        )


def excerpt_ranges(words: Words, seed_indices: np.ndarray, min_words: int) -> Columns:
    """Return each seed's word position (``place``) and the byte range of its excerpt."""
    doc_indices = words.owners[seed_indices]
    first = np.maximum(
        seed_indices - context_words(min_words), words.bounds[doc_indices]
    )
    last = np.minimum(
        seed_indices + context_words(min_words), words.bounds[doc_indices + 1] - 1
    )
    return {
        "place": (seed_indices - words.bounds[doc_indices]).astype(np.int32),
        "context_start": words.starts[first].astype(np.int32),
        "context_end": (words.starts[last] + words.lengths[last]).astype(np.int32),
    }


def _stretches(seeds: pa.Table) -> pa.Table:
    """Group nearby seeds with the same document and origin into segments of sorted ``marks``."""
    serials, marks, origins = (
        seeds[name].to_numpy() for name in ("serial", "mark", "origin")
    )
    order = np.argsort(serials << _SERIAL_SHIFT | marks)
    order = order[np.argsort(origins[order], kind="stable")]
    bounds = run_bounds(
        origins[order], serials[order], marks[order] >> SEGMENT_BITS + 1
    )
    first_rows = order[bounds[:-1]]
    marks = pa.ListArray.from_arrays(bounds, marks[order])
    return pa.table(
        {"serial": serials[first_rows], "origin": origins[first_rows], "marks": marks}
    )


def _replicate_to_block_pairs(segments: DataFrame) -> DataFrame:
    """Replicate each segment once per block of its origin.

    ``meeting`` identifies the block pair, ``side`` the segment's own side of it, and ``facing`` the opposite side.
    """
    block_size = min(
        max(segments.count() // _MIN_BUCKETS, _MIN_PART_STRETCHES), _MAX_PART_STRETCHES
    )
    block_counts = segments.groupBy("origin").agg(
        ceil(count("*") / block_size).alias("parts")
    )
    num_blocks = coalesce("parts", lit(1))
    return (
        segments.join(
            broadcast_if_small(block_counts.filter("parts > 1")), "origin", "left"
        )
        .withColumn("own", pmod(xxhash64("serial", col("marks")[0]), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            "serial",
            "marks",
            xxhash64("origin", least("own", "other"), greatest("own", "other")).alias(
                "meeting"
            ),
            xxhash64("origin", "own", "other").alias("side"),
            xxhash64("origin", "other", "own").alias("facing"),
        )
    )


def _materialize_in_passes(
    build_pass: Callable[[int], DataFrame], num_passes: int
) -> DataFrame:
    """Union the results of all passes. Each is materialized to free its shuffle files before the next starts."""
    return reduce(
        DataFrame.union,
        [store(build_pass(pass_index)) for pass_index in range(num_passes)],
    )


def _map_buckets(
    rows: DataFrame, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``function`` to each bucket. Rows are few but compute-heavy, so partitions are not coalesced."""
    rows = rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket"
    )
    # Without the lambda, Spark would count a method's ``self`` as a parameter and also pass the grouping key.
    return rows.groupBy("bucket").applyInArrow(lambda bucket: function(bucket), schema)
