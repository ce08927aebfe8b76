"""Match each seed to an earlier occurrence that it aligns with, among segments that share seeds.

A segment is a group of nearby seeds from one document, plus a sketch of the surrounding words. Candidates are looked
up by rare anchors or rare words, then go through increasingly expensive filters before alignment. Each filter checks
a necessary condition for a passage, so none introduces false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache, cached_property, partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farehouse.llm.chaining import (
    Match,
    WordOrderFilter,
    anchor_spacing,
    find_chained_passages,
    find_passage_at_seed,
)
from farehouse.llm.words import hash_ngrams, positions_within_runs, top_bits

SEGMENT_BITS = 6
SEGMENT_WORDS = 1 << SEGMENT_BITS
SKETCH_BATCH_SIZE = 512

_FAILURE_CACHE_SIZE = 1 << 14
_MAX_SLOT_BITS = 23
_HASH_MULTIPLIER = np.int64(0x5851F42D4C957F2D)


@dataclass(frozen=True)
class PassageCriteria:
    """The thresholds that a match must meet to count as a duplicate passage."""

    min_words: int
    min_identity: float
    seed_words: int

    @cached_property
    def anchor_words(self) -> int:
        return anchor_spacing(self.min_identity, self.seed_words)[0]

    @cached_property
    def reach(self) -> int:
        return sketch_radius(self.min_words, self.min_identity, self.seed_words)

    @cached_property
    def sketch_words(self) -> int:
        return 2 * self.reach + self.seed_words + SEGMENT_WORDS - 1

    @cached_property
    def least_matched(self) -> float:
        return self.min_words * self.min_identity - 1e-9


def sketch_radius(min_words: int, min_identity: float, seed_words: int) -> int:
    """Return the number of words that a sketch includes on each side of its seeds.

    This covers a minimum-length passage plus the distance to the next anchor, capped by the context size.
    """
    return (
        min(
            min_words + sum(anchor_spacing(min_identity, seed_words)),
            context_words(min_words),
        )
        - seed_words
    )


def context_words(min_words: int) -> int:
    """Return how many words an excerpt extends past its seeds, so alignment can cover edited text with no seeds."""
    return 2 * min_words


@dataclass(frozen=True)
class Segments:
    """Segments in columnar form, with one row per segment.

    A row can match rows whose index is below its ``earlier`` value and whose ``side`` equals its ``facing`` value.
    ``probing`` and ``offered`` are masks with one column per position in the segment. They mark the seeds that
    need a match and the seeds that can serve as one, respectively.
    """

    rule: PassageCriteria
    sketches: np.ndarray
    probing: np.ndarray
    offered: np.ndarray
    side: np.ndarray
    facing: np.ndarray
    earlier: np.ndarray
    _failed: set[bytes] = field(default_factory=set, init=False)

    def pairs(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(row, position, source_row, source_position)`` for each seed that aligns with an earlier one."""
        rows = np.flatnonzero(self.probing.any(axis=1))
        for probe_rows in _iter_batches(rows):
            for row, candidate_batches in self._candidates(probe_rows):
                pending = self.probing[row].copy()
                for candidates in candidate_batches:
                    candidates, maybe_exact = self._plausible(row, pending, candidates)
                    if maybe_exact.any():
                        yield from self._copied(row, pending, candidates[maybe_exact])
                    if len(candidates) and pending.any():
                        yield from self._edited(row, pending, candidates)
                    if not pending.any():
                        break

    @cached_property
    def _seeds(self) -> np.ndarray:
        """The seed hash at each position, or zero where there is no seed."""
        radius = self.rule.reach
        length = self.rule.seed_words
        has_seed = self.probing | self.offered
        seeds = np.zeros(has_seed.shape, np.uint32)
        for hashes, contexts, mask in zip(
            *map(_iter_batches, (seeds, self._around_seed, has_seed)), strict=True
        ):
            hashes[mask] = hash_ngrams(
                contexts[:, :, radius : radius + length][mask].ravel(), length
            )[::length]
        return seeds

    @cached_property
    def _around_seed(self) -> np.ndarray:
        return sliding_window_view(
            self.sketches, 2 * self.rule.reach + self.rule.seed_words, axis=1
        )

    @cached_property
    def _holders(self) -> np.ndarray:
        """The rows with an ``offered`` seed, deduplicated by content to keep the earliest."""
        first_row_by_content: dict[bytes, int] = {}
        for rows in _iter_batches(np.flatnonzero(self.offered.any(axis=1))):
            parts = (
                self.side[rows, None],
                self.sketches[rows],
                np.packbits(self.offered[rows], axis=1),
            )
            row_bytes = np.hstack([part.view(np.uint8) for part in parts])
            for content, row in zip(
                row_bytes.view(f"V{row_bytes.shape[1]}").ravel().tolist(),
                rows.tolist(),
                strict=True,
            ):
                first_row_by_content.setdefault(content, row)
        return np.fromiter(first_row_by_content.values(), np.int64)

    @cached_property
    def _by_anchor(self) -> _SegmentIndex:
        return _SegmentIndex(self, self._holders, self.rule.anchor_words)

    @cached_property
    def _by_word(self) -> _SegmentIndex:
        return _SegmentIndex(self, self._holders, 1)

    def _candidates(
        self, rows: np.ndarray
    ) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        """Yield each of ``rows`` that may have a match, with batches of candidate rows that cover all its matches.

        A passage starts and ends with an anchor, so a shorter range cannot contain all its anchors, and the range
        with the most frequent ones is safe to skip. Frequent words are also skipped, as long as they cannot form a
        passage on their own. The lookup uses the remaining anchors or words, whichever have fewer postings.
        """
        offsets, counts = self._by_anchor.look_up(rows)
        skip_width = self.rule.min_words - self.rule.anchor_words
        has_postings = counts > 0
        span = (
            has_postings.shape[1]
            - has_postings[:, ::-1].argmax(axis=1)
            - has_postings.argmax(axis=1)
        )
        if not (eligible := has_postings.any(axis=1) & (span > skip_width)).any():
            return
        rows = rows[eligible]
        offsets = offsets[eligible]
        counts = counts[eligible]
        prefix_sums = np.pad(counts.cumsum(axis=1), [(0, 0), (1, 0)])
        skip_start = (
            prefix_sums[:, skip_width:]
            - prefix_sums[:, : prefix_sums.shape[1] - skip_width]
        ).argmax(axis=1)
        relative_positions = np.arange(counts.shape[1]) - skip_start[:, None]
        rare_anchors = (counts > 0) & (
            (relative_positions < 0) | (relative_positions >= skip_width)
        )

        word_offsets, word_counts = self._by_word.look_up(rows)
        threshold_bits = np.zeros(len(rows), np.int64)
        for step in reversed(range(int(word_counts.max()).bit_length().bit_length())):
            frequent_words = (
                word_counts >> (threshold_bits + (1 << step) - 1)[:, None] > 0
            )
            threshold_bits += (
                self._leaves_room(frequent_words, counts > 0, self.probing[rows])
                << step
            )
        rare_words = (word_counts > 0) & (word_counts >> threshold_bits[:, None] == 0)
        for i in np.flatnonzero(rare_words.any(axis=1)):
            by_anchor = self._by_anchor, _counts_by_start(
                offsets[i][rare_anchors[i]], counts[i][rare_anchors[i]]
            )
            by_word = self._by_word, _counts_by_start(
                word_offsets[i][rare_words[i]], word_counts[i][rare_words[i]]
            )
            index, ranges = min(
                by_anchor, by_word, key=lambda choice: sum(choice[1].values())
            )
            yield rows[i], index.growing_batches(
                *np.array([[*ranges], [*ranges.values()]], np.int32)
            )

    def _leaves_room(
        self, word_mask: np.ndarray, anchor_mask: np.ndarray, seed_mask: np.ndarray
    ) -> np.ndarray:
        """Return, per row, whether the selected words and anchors alone could form a passage reaching its seeds."""
        criteria = self.rule
        positions = np.arange(anchor_mask.shape[1])
        first_seed = criteria.reach + seed_mask.argmax(axis=1)[:, None]
        last_seed = (
            criteria.reach
            + SEGMENT_WORDS
            - 1
            - seed_mask[:, ::-1].argmax(axis=1)[:, None]
        )
        prefix_scores = np.zeros((len(word_mask), word_mask.shape[1] + 1))
        np.cumsum(word_mask - criteria.min_identity, axis=1, out=prefix_scores[:, 1:])
        start_scores = np.where(
            anchor_mask & (positions <= last_seed),
            prefix_scores[:, : len(positions)],
            np.inf,
        )
        min_start_scores = np.minimum.accumulate(
            start_scores[:, : prefix_scores.shape[1] - criteria.min_words], axis=1
        )
        is_valid_end = anchor_mask & (
            positions + criteria.anchor_words >= first_seed + criteria.seed_words
        )
        meets_identity = (
            prefix_scores[:, criteria.min_words :] + 1e-6 >= min_start_scores
        )
        return (
            meets_identity
            & is_valid_end[:, criteria.min_words - criteria.anchor_words :]
        ).any(axis=1)

    def _plausible(
        self, row: int, pending: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter ``candidates`` to those that share a pending seed and enough words and anchors for a passage.

        Returns the remaining candidates and a mask of those that may be exact matches.
        """
        criteria, sketch = self.rule, self.sketches[row]
        word_mask = _held(sketch, self.sketches[candidates]) & (sketch > 0)
        eligible = word_mask.sum(axis=1) >= criteria.least_matched
        if not eligible.any():
            return candidates[eligible], eligible[eligible]
        candidates = candidates[eligible]
        word_mask = word_mask[eligible]
        shingles = (
            _hash_shingles(
                self.sketches[np.append(candidates, row)], criteria.anchor_words
            )
            >> 48
        ).astype(np.uint16)
        anchor_mask = (
            _held(shingles[-1], shingles[:-1])
            & word_mask[:, : shingles.shape[1]]
            & word_mask[:, criteria.anchor_words - 1 :]
        )
        candidate_seeds = (self._seeds[candidates] * self.offered[candidates]).astype(
            np.uint16
        )
        seed_mask = _held(self._seeds[row].astype(np.uint16), candidate_seeds) & pending
        eligible = seed_mask.any(axis=1) & self._leaves_room(
            word_mask, anchor_mask, seed_mask
        )
        exact_run = b"\1" * (criteria.min_words - criteria.anchor_words + 1)
        return candidates[eligible], np.array(
            [exact_run in mask.tobytes() for mask in anchor_mask[eligible]], bool
        )

    def _copied(
        self, row: int, pending: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Pair each ``pending`` seed with its longest exact match in ``candidates``, if it reaches ``min_words``."""
        radius = self.rule.reach
        candidate_seeds = self._seeds[candidates]
        offered = self.offered[candidates]
        for position in np.flatnonzero(pending):
            if not pending[position]:
                continue
            hit_rows, hit_positions = np.nonzero(
                offered & (candidate_seeds == self._seeds[row, position])
            )
            sketch = self._around_seed[row, position]
            word_matches = (
                self._around_seed[candidates[hit_rows], hit_positions] == sketch
            ) & (sketch > 0)
            forward_lengths = _count_leading_true(word_matches[:, radius:])
            lengths = (
                forward_lengths + _count_leading_true(word_matches[:, radius::-1]) - 1
            )
            if (
                len(lengths)
                and lengths[best := lengths.argmax()] >= self.rule.min_words
            ):
                self._settle(row, pending, position, forward_lengths[best])
                yield row, position, candidates[hit_rows[best]], hit_positions[best]

    def _edited(
        self, row: int, pending: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Pair each ``pending`` seed with the first candidate that it aligns with, allowing edits."""
        order_filter = WordOrderFilter(_sketch_to_words(self.sketches[row]))
        for candidate in candidates:
            if order_filter.shares(
                _sketch_to_words(self.sketches[candidate]), self.rule.least_matched
            ):
                yield from self._aligned(row, pending, candidate)
                if not pending.any():
                    return

    def _aligned(
        self, row: int, pending: np.ndarray, source_row: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Pair each ``pending`` seed with its first occurrence in ``source_row`` that extends to a passage.

        Seeds within a periodic run all chain the same matches, so they reuse the chains computed for its two ends.
        """
        criteria = self.rule
        sketches = (self.sketches[row], self.sketches[source_row])
        (target, source), thresholds = map(_sketch_to_words, sketches), (
            criteria.min_words,
            criteria.min_identity,
        )
        start, source_start = (
            int(np.count_nonzero(sketch[: criteria.reach])) for sketch in sketches
        )
        seed_matches = (
            (self._seeds[row, :, None] == self._seeds[source_row])
            & pending[:, None]
            & self.offered[source_row]
        )
        seeds = [
            Match(start + a, source_start + b, criteria.seed_words)
            for a, b in np.argwhere(seed_matches).tolist()
        ]

        @cache
        def find_passages_at_shift(shift: int) -> list[tuple[int, int]]:
            return find_chained_passages(
                target, source, Match(0, shift, criteria.seed_words), *thresholds
            )

        @cache
        def find_passages_for_ngram(*words: int) -> list[tuple[int, int]]:
            shifts = [
                b - a
                for a, b, length in seeds
                if tuple(target[a : a + length]) == words
            ]
            return find_passages_at_shift(shifts[0]) + find_passages_at_shift(
                shifts[-1]
            )

        def may_chain(seed: Match) -> bool:
            if self.offered[row, seed.start - start]:
                return True
            return any(
                a <= seed.start and seed.end <= b
                for a, b in find_passages_for_ngram(*target[seed.start : seed.end])
            )

        for seed in seeds:
            if not pending[position := seed.start - start]:
                continue
            source_position = seed.source_start - source_start
            cache_key = (
                self._around_seed[row, position].tobytes()
                + self._around_seed[source_row, source_position].tobytes()
            )
            if cache_key in self._failed:
                continue
            if passage := find_passage_at_seed(
                target,
                source,
                seed,
                criteria.reach,
                *thresholds,
                partial(may_chain, seed),
            ):
                self._settle(row, pending, position, passage[1] - seed.start)
                yield row, position, source_row, source_position
            else:
                self._failed.add(cache_key)
        if len(self._failed) > _FAILURE_CACHE_SIZE:
            self._failed.clear()

    def _settle(
        self, row: int, pending: np.ndarray, position: int, forward_length: int
    ) -> None:
        """Clear ``pending`` for a matched seed and its repeats in the passage's next ``forward_length`` words."""
        covered = slice(
            position, position + max(forward_length - self.rule.seed_words, 0) + 1
        )
        pending[covered] &= self._seeds[row, covered] != self._seeds[row, position]


class _SegmentIndex:
    """An inverted index of source segments, keyed by ``side`` and each ``length``-word n-gram in their sketches."""

    def __init__(
        self, segments: Segments, source_rows: np.ndarray, length: int
    ) -> None:
        num_rows, width = segments.sketches.shape
        self._stretches = segments
        self._length = length
        self._row_bits = num_rows.bit_length()
        # Most n-grams have no earlier occurrence. Storing the earliest row per hash slot lets them skip the search.
        self._slot_bits = min((num_rows * width).bit_length() + 1, _MAX_SLOT_BITS)
        self._earliest = np.full(
            1 << self._slot_bits, num_rows, np.min_scalar_type(num_rows)
        )
        entries = np.empty(len(source_rows) * width, np.int64)
        num_entries = 0
        for rows in _iter_batches(source_rows):
            keys, is_complete = self._keys(rows, segments.side)
            batch_entries = np.sort((keys | rows[:, None])[is_complete])
            batch_entries = batch_entries[
                np.append(True, batch_entries[1:] != batch_entries[:-1])
            ]
            np.minimum.at(
                self._earliest,
                self._slots(batch_entries),
                self._rows(batch_entries).astype(self._earliest.dtype),
            )
            entries[num_entries : num_entries + len(batch_entries)] = batch_entries
            num_entries += len(batch_entries)
        self._entries = entries[:num_entries]
        if len(source_rows) > SKETCH_BATCH_SIZE:
            self._entries.sort()

    def look_up(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and count of the postings from earlier documents for each n-gram in ``rows``."""
        (keys, is_complete), row_limits = (
            self._keys(rows, self._stretches.facing),
            self._stretches.earlier[rows],
        )
        key_indices = np.flatnonzero(
            is_complete & (self._earliest.take(self._slots(keys)) < row_limits[:, None])
        )
        key_indices = key_indices[np.argsort(keys.take(key_indices))]
        offsets, counts = np.zeros((2, keys.size), np.int32)
        offsets[key_indices] = starts = self._entries.searchsorted(
            keys.take(key_indices)
        )
        counts[key_indices] = (
            self._entries.searchsorted(
                keys.take(key_indices) | row_limits[key_indices // keys.shape[1]]
            )
            - starts
        )
        return offsets.reshape(keys.shape), counts.reshape(keys.shape)

    def growing_batches(
        self, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the distinct rows of the given posting lists in batches, starting small as most searches end early."""
        offset = 0
        fetch_size = 16
        seen = np.zeros(len(self._stretches.sketches), bool)
        while (
            fetch_counts := np.minimum(np.maximum(counts - offset, 0), fetch_size)
        ).any():
            rows = self._rows(
                self._entries[
                    np.repeat(starts + offset, fetch_counts)
                    + positions_within_runs(fetch_counts)
                ]
            )
            rows = np.unique(rows[~seen[rows]])
            seen[rows] = True
            yield from _iter_batches(rows)
            offset = offset + fetch_size
            fetch_size = min(8 * fetch_size, SKETCH_BATCH_SIZE)

    def _keys(
        self, rows: np.ndarray, sides: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sketches = self._stretches.sketches[rows]
        keys = _hash_shingles(sketches, self._length)
        keys ^= sides[rows, None]
        keys &= -1 << self._row_bits
        return keys, (sketches[:, : keys.shape[1]] > 0) & (
            sketches[:, self._length - 1 :] > 0
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return top_bits(keys.view(np.uint64), self._slot_bits)

    def _rows(self, entries: np.ndarray) -> np.ndarray:
        return entries & (1 << self._row_bits) - 1


def _iter_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + SKETCH_BATCH_SIZE]
        for start in range(0, len(rows), SKETCH_BATCH_SIZE)
    )


def _sketch_to_words(sketch: np.ndarray) -> list[int]:
    return sketch[sketch > 0].tolist()


def _hash_shingles(sketches: np.ndarray, length: int) -> np.ndarray:
    """Hash each ``length``-word shingle by reading up to four words as one integer. The high bits are best mixed."""
    padded = np.append(sketches, np.zeros(3, np.uint16))
    shingles = np.ndarray(
        (len(sketches), sketches.shape[1] - length + 1),
        "<i8",
        padded,
        strides=sketches.strides,
    )
    return (
        shingles if length >= 4 else shingles & (1 << 16 * length) - 1
    ) * _HASH_MULTIPLIER


def _counts_by_start(starts: np.ndarray, counts: np.ndarray) -> dict[int, int]:
    return dict(zip(starts.tolist(), counts.tolist(), strict=True))


def _count_leading_true(flags: np.ndarray) -> np.ndarray:
    """Count the leading true values in each row."""
    first_false = flags.argmin(axis=1)
    return np.where(first_false, first_false, flags[:, 0] * flags.shape[1])


def _held(values: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return a mask of which 16-bit ``values`` occur in each row of ``candidates``."""
    slots = np.zeros(1 << 16, np.min_scalar_type(len(values)))
    slots[values] = np.arange(1, len(values) + 1)
    is_present = np.zeros((len(candidates), len(values) + 1), bool)
    is_present.ravel()[
        slots.take(candidates)
        + np.arange(0, is_present.size, is_present.shape[1])[:, None]
    ] = True
    return is_present.take(slots[values], axis=1)
