"""Seed-chain-align search for near-duplicate passages between two word sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import islice
from math import ceil
from typing import NamedTuple

_GAP_COST = 0.1
_MAX_BRIDGED_EDITS = 6
_LOOKAHEAD = 256
_WORD_BATCH_SIZE = 8
_ALIGNMENT_CACHE_SIZE = 1024


class Match(NamedTuple):
    """An exact match of ``length`` words at ``start`` in the target and ``source_start`` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


def find_passages(
    target: list[int],
    source: list[int],
    seeds: Iterable[tuple[int, int]],
    min_words: int,
    min_identity: float,
) -> list[tuple[int, int]]:
    """Return the word ranges of ``target`` that align with ``source`` through ``seeds`` (sorted position pairs).

    Each range has at least ``min_words`` words and at most ``1 - min_identity`` edits per word.
    """
    matches = _extend_seeds(target, source, seeds, min_words)
    passages = [
        (match.start, match.end) for match in matches if match.length >= min_words
    ]
    covered = bytearray(len(target))
    for chain in chain_matches(matches):
        # Skip redundant chains that mostly overlap a better chain's alignment, as happens in periodic text.
        if (
            2 * covered.count(1, chain[0].start, chain[-1].end)
            > chain[-1].end - chain[0].start
        ):
            continue
        for start, end, edits in _align_chain(target, source, chain, 1 - min_identity):
            covered[start:end] = b"\1" * (end - start)
            if (
                end - start >= min_words
                and edits <= (end - start) * (1 - min_identity) + 1e-9
            ):
                passages.append((start, end))
    return passages


@cache
def anchor_spacing(min_identity: float, seed_words: int) -> tuple[int, int]:
    """Return the anchor (exact match) length and the maximum gap between anchors in an extension, in words.

    Every passage starts and ends with an anchor, because no extension step meets ``min_identity`` without one.
    """
    length = (
        seed_words
        if min_identity == 1
        else min(seed_words, ceil(min_identity / (1 - min_identity) - 1e-6))
    )
    return length, _MAX_BRIDGED_EDITS * length


def find_passage_at_seed(
    target: list[int],
    source: list[int],
    seed: Match,
    radius: int,
    min_words: int,
    min_identity: float,
    may_chain: Callable[[], bool] = lambda: True,
) -> tuple[int, int] | None:
    """Find a passage containing ``seed`` within ``radius`` words of it. Try the seed alone, then chain all seeds."""
    start = max(seed.start - radius, 0)
    source_start = max(seed.source_start - radius, 0)
    target = target[start : seed.end + radius]
    source = source[source_start : seed.source_end + radius]
    seed = Match(seed.start - start, seed.source_start - source_start, seed.length)

    def find_enclosing_passage(
        passages: list[tuple[int, int]],
    ) -> tuple[int, int] | None:
        return next(
            (
                (start + a, start + b)
                for a, b in passages
                if a <= seed.start and seed.end <= b
            ),
            None,
        )

    single_seed_passage = find_enclosing_passage(
        find_passages(target, source, [seed[:2]], min_words, min_identity)
    )
    if single_seed_passage or not may_chain():
        return single_seed_passage
    return find_enclosing_passage(
        find_chained_passages(target, source, seed, min_words, min_identity)
    )


def find_chained_passages(
    target: list[int],
    source: list[int],
    seed: Match,
    min_words: int,
    min_identity: float,
) -> list[tuple[int, int]]:
    """Find passages seeded by all shared shingles. Repeats use the occurrence nearest the diagonal of ``seed``."""
    seeds = _find_shared_seeds(
        target, source, seed.length, seed.source_start - seed.start
    )
    return find_passages(target, source, seeds, min_words, min_identity)


def chain_matches(
    matches: Sequence[Match], gap_cost: float = _GAP_COST
) -> list[list[Match]]:
    """Group matches into collinear chains, highest-scoring chain first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either sequence. The
    gap cost separates into one term per endpoint, so a sweep along the target can find each match's best
    predecessor with a prefix-maximum query over the source positions of completed matches: O(n log n) overall.
    """
    if len(matches) == 1:
        return [list(matches)]
    indices = range(len(matches))
    source_positions = sorted(
        {pos for match in matches for pos in (match.source_start, match.source_end)}
    )
    pos_rank = {pos: idx for idx, pos in enumerate(source_positions, 1)}
    tree = _MaxFenwickTree(len(pos_rank), (0.0, -1))
    pending = sorted(indices, key=lambda idx: matches[idx].end, reverse=True)
    scores = [0.0] * len(matches)
    predecessors = [-1] * len(matches)
    for idx in sorted(indices, key=matches.__getitem__):
        match = matches[idx]
        while matches[pending[-1]].end <= match.start:
            prev = matches[prev_idx := pending.pop()]
            tree.raise_to(
                pos_rank[prev.source_end],
                (scores[prev_idx] + gap_cost * (prev.end + prev.source_end), prev_idx),
            )
        best_score, best_idx = tree.up_to(pos_rank[match.source_start])
        gain = best_score - gap_cost * (match.start + match.source_start)
        scores[idx], predecessors[idx] = (
            (match.length + gain, best_idx) if gain > 0 else (match.length, -1)
        )

    chains, visited = [], {-1}
    for idx in sorted(indices, key=scores.__getitem__, reverse=True):
        chain = []
        while idx not in visited:
            visited.add(idx)
            chain.append(matches[idx])
            idx = predecessors[idx]
        if chain:
            chains.append(chain[::-1])
    return chains


def edit_distance(a: Sequence[int], b: Sequence[int], limit: int) -> int | None:
    """Return the Levenshtein distance between ``a`` and ``b``, or None if it exceeds ``limit``."""
    diagonal = len(b) - len(a)
    if (
        abs(diagonal) > limit
        or max(len(a), len(b)) - sum(map(set(b).__contains__, a)) > limit
    ):
        return None
    for edits, (min_diagonal, wavefront) in enumerate(
        islice(_iter_wavefronts(a, b), limit + 1)
    ):
        if edits >= abs(diagonal) and wavefront[diagonal - min_diagonal] == len(a):
            return edits
    return None


class WordOrderFilter:
    """A prefilter that stores a position bitmask per target word to reject sources without a full alignment."""

    def __init__(self, target: list[int]) -> None:
        self._length, self._masks = len(target), {}
        for pos, word in enumerate(target):
            self._masks[word] = self._masks.get(word, 0) | 1 << pos

    def shares(self, source: list[int], min_score: float) -> bool:
        """Return whether a target range aligns to part of ``source`` with length minus edits >= ``min_score``.

        A longest common subsequence bound rejects most sources; Myers' bit-parallel edit distance checks the rest.
        """
        masks = list(map(self._masks.get, source))
        full_mask = (1 << self._length) - 1
        unmatched = full_mask
        for mask in filter(None, masks):
            matched = unmatched & mask
            unmatched = (unmatched + matched) | (unmatched - matched)
        if self._length - (unmatched & full_mask).bit_count() < min_score:
            return False
        vert_pos, vert_neg, score = full_mask, 0, 0
        for mask in masks:
            equal = (mask or 0) | vert_neg
            diag_zero = (((equal & vert_pos) + vert_pos) ^ vert_pos | equal) & full_mask
            horiz_pos = (vert_neg | full_mask ^ (diag_zero | vert_pos)) << 1
            horiz_neg = (vert_pos & diag_zero) << 1
            score += (horiz_neg > full_mask) - (horiz_pos > full_mask)
            if score >= min_score:
                return True
            vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
            vert_neg = horiz_pos & diag_zero
        return False


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over indices 1 to ``size``."""

    def __init__(self, size: int, lowest: tuple[float, int]) -> None:
        self._nodes = [lowest] * (size + 1)

    def raise_to(self, idx: int, value: tuple[float, int]) -> None:
        while idx < len(self._nodes) and self._nodes[idx] < value:
            self._nodes[idx] = value
            idx += idx & -idx

    def up_to(self, idx: int) -> tuple[float, int]:
        best = self._nodes[0]
        while idx:
            if self._nodes[idx] > best:
                best = self._nodes[idx]
            idx -= idx & -idx
        return best


def _find_shared_seeds(
    target: list[int], source: list[int], seed_words: int, diagonal: int
) -> Iterator[tuple[int, int]]:
    """Yield the target and source position of each shared shingle, using the source occurrence nearest ``diagonal``."""
    shingle_index: dict[tuple[int, ...], list[int]] = {}
    for pos, shingle in enumerate(_iter_shingles(source, seed_words)):
        shingle_index.setdefault(shingle, []).append(pos)
    for pos, hits in enumerate(
        map(shingle_index.get, _iter_shingles(target, seed_words))
    ):
        if hits:
            idx = bisect_left(hits, pos + diagonal, hi=len(hits) - 1)
            yield pos, hits[
                (
                    idx - 1
                    if idx and 2 * (pos + diagonal) <= hits[idx - 1] + hits[idx]
                    else idx
                )
            ]


def _iter_shingles(words: Sequence[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*[words[start:] for start in range(length)], strict=False)


def _extend_seeds(
    target: list[int],
    source: list[int],
    seeds: Iterable[tuple[int, int]],
    min_words: int,
) -> list[Match]:
    """Extend seeds to maximal exact matches, skipping seeds well inside an earlier match (common in periodic text)."""
    matches, end_by_diagonal, max_end = [], {}, 0
    for pos, source_pos in seeds:
        diagonal = source_pos - pos
        if pos < end_by_diagonal.get(diagonal, 0) or pos + min_words <= max_end:
            continue
        start = pos
        end = pos + _common_prefix_length(target, pos, source, source_pos)
        min_start = max(0, -diagonal)
        while (lo := start - _WORD_BATCH_SIZE) >= min_start and target[
            lo:start
        ] == source[lo + diagonal : start + diagonal]:
            start = lo
        while start > min_start and target[start - 1] == source[start - 1 + diagonal]:
            start -= 1
        if end > start:
            matches.append(Match(start, start + diagonal, end - start))
            end_by_diagonal[diagonal], max_end = end, max(max_end, end)
    return matches


def _align_chain(
    target: list[int], source: list[int], chain: list[Match], edit_rate: float
) -> Iterator[tuple[int, int, int]]:
    """Split a chain at gaps that exceed the edit limit, extend each segment, and yield its (start, end, edits)."""
    first, edits = chain[0], 0
    for last, next_match in zip(chain, [*chain[1:], None], strict=True):
        if next_match:
            gap = tuple(target[last.end : next_match.start])
            limit = _MAX_BRIDGED_EDITS + int(len(gap) * edit_rate)
            distance = _cached_edit_distance(
                gap, tuple(source[last.source_end : next_match.source_start]), limit
            )
            if distance is not None:
                edits += distance
                continue
        left_words, left_edits = _extend_alignment(
            target, first.start, source, first.source_start, -1, edit_rate
        )
        right_words, right_edits = _extend_alignment(
            target, last.end, source, last.source_end, 1, edit_rate
        )
        yield first.start - left_words, last.end + right_words, edits + left_edits + right_edits
        first, edits = next_match, 0


@lru_cache(_ALIGNMENT_CACHE_SIZE)
def _cached_edit_distance(
    a: tuple[int, ...], b: tuple[int, ...], limit: int
) -> int | None:
    """Memoize ``edit_distance``, since the chains of neighbouring seeds share most of their gaps."""
    return edit_distance(a, b, limit)


def _extend_alignment(
    a: list[int], i: int, b: list[int], j: int, direction: int, edit_rate: float
) -> tuple[int, int]:
    """Extend from ``i`` and ``j`` in steps that each satisfy ``edit_rate``. Return (words of ``a`` added, edits)."""

    def find_step(a_lookahead: int, b_lookahead: int) -> tuple[int, int, int] | None:
        if direction > 0:
            a_window = a[i : i + a_lookahead]
            b_window = b[j : j + b_lookahead]
        else:
            a_window = a[max(0, i - a_lookahead) : i][::-1]
            b_window = b[max(0, j - b_lookahead) : j][::-1]
        return (
            _find_extension_step(tuple(a_window), tuple(b_window), edit_rate)
            if a_window and b_window
            else None
        )

    lookahead = _extension_lookahead(edit_rate)
    origin = i
    total_edits = 0
    while step := find_step(lookahead, min(lookahead + _MAX_BRIDGED_EDITS, _LOOKAHEAD)):
        length, diagonal, edits = (
            step if step[0] < lookahead else find_step(_LOOKAHEAD, _LOOKAHEAD)
        )
        i, j, total_edits = (
            i + direction * length,
            j + direction * (length + diagonal),
            total_edits + edits,
        )
    return abs(i - origin), total_edits


@cache
def _extension_lookahead(edit_rate: float) -> int:
    """Return the lookahead needed to test an extension step. A step this long has budget for any allowed edits."""
    break_even_length = _MAX_BRIDGED_EDITS / edit_rate + 1 if edit_rate else _LOOKAHEAD
    return min(
        max(
            ceil(break_even_length),
            sum(anchor_spacing(1 - edit_rate, _MAX_BRIDGED_EDITS)),
        ),
        _LOOKAHEAD,
    )


@lru_cache(_ALIGNMENT_CACHE_SIZE)
def _find_extension_step(
    ours: tuple[int, ...], theirs: tuple[int, ...], edit_rate: float
) -> tuple[int, int, int] | None:
    """Return (length, diagonal, edits) for the step with the fewest edits that satisfies ``edit_rate``, or None."""
    anchor_len, max_gap = anchor_spacing(1 - edit_rate, _MAX_BRIDGED_EDITS)
    lookahead = anchor_len + max_gap
    # A step that starts with an edit needs an anchor to stay within the edit rate.
    if ours[0] != theirs[0] and set(
        _iter_shingles(ours[:lookahead], anchor_len)
    ).isdisjoint(_iter_shingles(theirs[:lookahead], anchor_len)):
        return None
    for edits, (min_diagonal, wavefront) in enumerate(
        islice(_iter_wavefronts(ours, theirs), _MAX_BRIDGED_EDITS + 1)
    ):
        length = max(wavefront)
        if length > edits and length * edit_rate + 1e-9 >= edits:
            return length, min_diagonal + wavefront.index(length), edits
    return None


def _iter_wavefronts(
    a: Sequence[int], b: Sequence[int]
) -> Iterator[tuple[int, list[int]]]:
    """Yield the wavefront for 0, 1, 2... edits: the furthest position reached in ``a`` on each diagonal.

    A diagonal is the position in ``b`` minus the position in ``a``. Each wavefront is yielded with its
    minimum diagonal, which corresponds to index 0.
    """
    len_a = len(a)
    len_b = len(b)
    min_diagonal = 0
    wavefront = [_common_prefix_length(a, 0, b, 0)]
    while True:
        yield min_diagonal, wavefront
        next_wavefront, below, current = [], -2, -2
        # Hot loop for every alignment: avoid ``min`` and ``max``, whose call overhead would dominate the runtime.
        for diagonal, above in enumerate([*wavefront, -2, -2], min_diagonal - 1):
            if -len_a <= diagonal <= len_b:
                pos = (current if current > above else above) + 1
                if below > pos:
                    pos = below
                if pos >= len_a or pos + diagonal >= len_b:
                    pos = len_a if len_a + diagonal < len_b else len_b - diagonal
                elif a[pos] == b[pos + diagonal]:
                    pos += 1 + _common_prefix_length(a, pos + 1, b, pos + diagonal + 1)
                next_wavefront.append(pos)
            below, current = current, above
        min_diagonal = max(min_diagonal - 1, -len_a)
        wavefront = next_wavefront


def _common_prefix_length(a: Sequence[int], i: int, b: Sequence[int], j: int) -> int:
    length = 0
    max_length = min(len(a) - i, len(b) - j)
    if max_length <= 0 or a[i] != b[j]:
        return 0
    while (end := length + _WORD_BATCH_SIZE) <= max_length and a[
        i + length : i + end
    ] == b[j + length : j + end]:
        length = end
    while length < max_length and a[i + length] == b[j + length]:
        length += 1
    return length
