"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Seeds are word shingles sampled by winnowing, which keeps the minimum hash in each window of 16.
2. Each seed is joined only to its first occurrence, so a passage in n documents produces only n links.
3. Excerpts of the earlier documents around those seeds are joined to the later document; see ``seed_links``.
4. The seeds are then chained and aligned; see ``chaining``.
5. This handles long duplicates cheaply. In the remaining text, every shingle is then a seed and every earlier
   occurrence a candidate; see ``seed_search``. Steps 3 and 4 are repeated for the resulting links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    length,
    lit,
    reduce,
    sort_array,
    struct,
    when,
)

from farehouse.llm.batches import Columns, map_chunks
from farehouse.llm.chaining import Match, find_passages, find_passage_at_seed
from farehouse.llm.frames import (
    KEY_COLUMNS,
    apply_decisions,
    slice_bytes,
    select_distinct_texts,
    store,
    encode_utf8,
    remove_spans,
)
from farehouse.llm.partners import sketch_radius
from farehouse.llm.seed_links import (
    Arrays,
    link_to_first_occurrences,
    build_excerpt_requests,
)
from farehouse.llm.seed_search import excerpt_ranges, link_remaining_seeds
from farehouse.llm.words import (
    Words,
    hash_ngrams,
    lengths_to_offsets,
    positions_within_runs,
)

MIN_WORDS = 50
MIN_IDENTITY = 0.8
SEED_WORDS = 5

_WINNOWING_WINDOW = 16
_SPANS_TYPE = "array<struct<start int, end int>>"
_MATCH_SCHEMA = f"id long, digest long, spans {_SPANS_TYPE}"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    min_identity: float = MIN_IDENTITY,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Return every row, with passages duplicated from an earlier document removed from its ``text``.

    A passage has at least ``min_words`` words, and needs at most ``1 - min_identity`` insertions,
    deletions or substitutions per word to equal the earlier one. Whitespace and ASCII case are
    ignored. No run of ``min_words`` input words remains intact in two documents. An edited passage
    is aligned from any ``seed_words`` consecutive unchanged words, regardless of where else they occur.
    It ends where its edit density exceeds what ``min_identity`` allows.

    Adds ``removed_spans``, the sorted, disjoint UTF-8 byte ranges removed, each from a passage's first
    word to its last, and ``removed_bytes``, their total length. Null texts, short texts and repetition
    within one document are left unchanged. Rows with the same id and text are treated as one document:
    they are not deduplicated against each other and get the same result.
    """
    if not 1 <= seed_words <= min_words or not 0.5 < min_identity <= 1:
        raise ValueError(
            "A seed must fit into a passage, and the identity must be above 0.5 and at most 1."
        )
    search = _SubstringSearch(
        min_words,
        min_identity,
        seed_words,
        min(_WINNOWING_WINDOW, min_words - seed_words + 1),
    )
    texts = select_distinct_texts(documents)
    sizes = store(texts.select(*KEY_COLUMNS, length("text").alias("size")))
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    links = link_to_first_occurrences(texts, search.seeds, total_bytes)
    copied_spans = _find_aligned_spans(
        build_excerpt_requests(links, min_words, search.least_spread, total_bytes),
        texts,
        search,
    )
    remaining_links = link_remaining_seeds(
        texts, sizes, _merge_spans(copied_spans), min_words, min_identity, seed_words
    )
    edited_spans = _find_aligned_spans(
        build_excerpt_requests(remaining_links, min_words, 0, total_bytes),
        texts,
        search,
        each_seed=True,
    )
    # There is at most one span per ``min_words`` words, so a shuffle hash join is cheaper than sorting the texts.
    removed_spans = store(_merge_spans(copied_spans.union(edited_spans))).hint(
        "shuffle_hash"
    )
    return apply_decisions(
        documents,
        removed_spans,
        lambda decision: _span_removal_columns(decision["spans"]),
    )


@dataclass(frozen=True)
class _SubstringSearch:
    """Executor-side search steps. One seed is selected from each window of ``winnowed`` consecutive shingles."""

    min_words: int
    min_identity: float
    seed_words: int
    winnowed: int

    @property
    def least_spread(self) -> int:
        """Minimum word span of a long duplicate's links. Other links are deferred to the exhaustive seed search."""
        return self.min_words - self.seed_words - 2 * (self.winnowed - 1)

    def seeds(self, batch: pa.RecordBatch) -> Arrays:
        """Return each seed with its word position (``place``) and the byte range of its excerpt."""
        words = Words([text.lower() for text in batch["text"].to_pylist()])
        shingles = hash_ngrams(words.hashes(), self.seed_words)
        window_counts = np.where(
            words.counts >= self.min_words,
            words.counts - self.seed_words - self.winnowed + 2,
            0,
        )
        seed_indices = self._winnow(shingles)[
            np.repeat(words.bounds[:-1], window_counts)
            + positions_within_runs(window_counts)
        ]
        seed_indices = seed_indices[np.diff(seed_indices, prepend=-1) > 0]
        return {
            **{
                name: batch[name].to_numpy()[words.owners[seed_indices]]
                for name in KEY_COLUMNS
            },
            **excerpt_ranges(words, seed_indices, self.min_words),
            "seed": shingles[seed_indices].view(np.int64),
        }

    def align(self, batch: pa.RecordBatch, each_seed: bool = False) -> Columns:
        """Return each document's ``spans`` that align with its excerpts.

        Seed chains are aligned first. If ``each_seed`` is set, uncovered seeds are then extended individually.
        """
        excerpts = batch["excerpts"].flatten()
        words = Words(
            [
                text.lower()
                for text in (
                    *batch["text"].to_pylist(),
                    *excerpts.field("text").to_pylist(),
                )
            ]
        )
        hashes = words.hashes()
        starts = words.starts
        ends = words.starts + words.lengths
        text_slices = [slice(*bounds) for bounds in pairwise(words.bounds.tolist())]
        sources = zip(
            text_slices[len(batch) :], _iter_seed_positions(excerpts), strict=True
        )
        spans = []
        radius = sketch_radius(self.min_words, self.min_identity, self.seed_words)
        for doc_slice, excerpt_count in zip(
            text_slices[: len(batch)],
            batch["excerpts"].value_lengths().to_pylist(),
            strict=True,
        ):
            target = hashes[doc_slice].tolist()
            covered = np.zeros(len(target), bool)
            for excerpt_slice, seeds in islice(sources, excerpt_count):
                if covered.all():
                    continue
                source = hashes[excerpt_slice].tolist()
                for start, end in find_passages(
                    target, source, seeds, self.min_words, self.min_identity
                ):
                    covered[start:end] = True
                for seed in (
                    (Match(*positions, self.seed_words) for positions in seeds)
                    if each_seed
                    else ()
                ):
                    if _is_seed_uncovered(target, covered, seed, radius):
                        passage = find_passage_at_seed(
                            target,
                            source,
                            seed,
                            radius,
                            self.min_words,
                            self.min_identity,
                        )
                        covered[slice(*passage or (0, 0))] = True
            span_bounds = doc_slice.start + np.flatnonzero(
                np.diff(covered, prepend=False, append=False)
            )
            spans.append(
                list(
                    zip(
                        starts[span_bounds[0::2]],
                        ends[span_bounds[1::2] - 1],
                        strict=True,
                    )
                )
            )
        return {**{name: batch[name] for name in KEY_COLUMNS}, "spans": spans}

    def _winnow(self, shingles: np.ndarray) -> np.ndarray:
        """Return the index of the minimum in each sliding window of ``winnowed`` hashes, leftmost on ties."""
        minima = shingles << np.uint64(32) | np.arange(len(shingles), dtype=np.uint64)
        width = 1
        while step := min(width, self.winnowed - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.uint32).astype(np.int64)


def _iter_seed_positions(excerpts: pa.StructArray) -> Iterator[list[tuple[int, int]]]:
    """Yield each excerpt's seeds as (position in the document, position in the excerpt) pairs."""
    target_positions, source_positions = (
        excerpts.field(name).flatten().to_numpy()
        for name in ("places", "source_places")
    )
    for start, end in pairwise(
        lengths_to_offsets(excerpts.field("places").value_lengths().to_numpy()).tolist()
    ):
        yield list(
            zip(
                target_positions[start:end].tolist(),
                source_positions[start:end].tolist(),
                strict=True,
            )
        )


def _is_seed_uncovered(
    target: list[int], covered: np.ndarray, seed: Match, radius: int
) -> bool:
    """Return whether ``seed``, or a repeat within ``radius`` (which shares its link), is not yet fully covered."""
    words = target[seed.start : seed.end]
    return any(
        target[position : position + seed.length] == words
        and not covered[position : position + seed.length].all()
        for position, word in enumerate(
            target[seed.start : seed.start + radius + 1], seed.start
        )
        if word == words[0]
    )


def _find_aligned_spans(
    requests: DataFrame,
    texts: DataFrame,
    search: _SubstringSearch,
    each_seed: bool = False,
) -> DataFrame:
    """Return the byte ranges that align with the requested excerpts of earlier documents."""
    excerpts = store(_extract_excerpts(store(requests), texts))
    matches = map_chunks(
        texts.join(excerpts, list(KEY_COLUMNS)),
        partial(search.align, each_seed=each_seed),
        _MATCH_SCHEMA,
    )
    return store(matches).select(*KEY_COLUMNS, inline("spans"))


def _extract_excerpts(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect each document's excerpts. Each covers different seeds, so the document's length bounds their size."""
    excerpt = struct(
        slice_bytes("text", col("start"), col("end")).alias("text"),
        "places",
        "source_places",
    )
    return (
        requests.join(
            texts.toDF("source_id", "source_digest", "text"),
            ["source_id", "source_digest"],
        )
        .select(*KEY_COLUMNS, excerpt.alias("excerpt"))
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set("excerpt").alias("excerpts"))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(*KEY_COLUMNS).orderBy("start")
    starts_new_span = col("start") > F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("passage", count_if(starts_new_span).over(window))
        .groupBy(*KEY_COLUMNS, "passage")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _span_removal_columns(spans: Column) -> dict[str, Column]:
    removed_spans = coalesce(spans, array().cast(_SPANS_TYPE))
    return {
        "text": when(spans.isNull(), col("text")).otherwise(
            remove_spans(encode_utf8(), spans)
        ),
        "removed_bytes": reduce(
            removed_spans,
            lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ),
        "removed_spans": removed_spans,
    }
