"""Sequence packing from a length histogram using non-negative least squares (NNLS).

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

from farehouse.llm.bins import BinPlan

_MAX_LENGTH_CLASSES = 256


def plan_windows(histogram: Mapping[int, int], window_size: int, depth: int) -> BinPlan:
    """Build a plan that packs sequences with the given length histogram into a small number of windows.

    Lengths are rounded up into at most 256 classes. Every combination of up to ``depth`` classes that
    fills a window is a candidate, and their repeat counts are fitted to the histogram. The counts are
    rounded and applied while matching sequences remain. Leftover sequences are packed with best-fit
    decreasing into the capacity left by rounding and into additional windows.
    """
    class_width = -(-window_size // _MAX_LENGTH_CLASSES)
    num_classes = window_size // class_width
    remaining = Counter(histogram)
    lengths_by_class: defaultdict[int, list[int]] = defaultdict(list)
    for length in sorted(remaining):
        lengths_by_class[-(-length // class_width)].append(length)

    combinations = np.array(
        list(_iter_integer_partitions(num_classes, depth, num_classes))
    )
    class_counts = np.array(
        [
            sum(remaining[length] for length in lengths_by_class[class_id])
            for class_id in range(num_classes + 1)
        ],
        float,
    )
    repeat_counts = np.rint(solve_repeat_counts(combinations, class_counts)).astype(
        np.int64
    )

    plan = BinPlan(window_size)
    for index in np.flatnonzero(repeat_counts):
        class_ids = [class_id for class_id in combinations[index].tolist() if class_id]
        pending_bins = int(repeat_counts[index])
        while pending_bins and (
            lengths := _select_longest_remaining(class_ids, lengths_by_class, remaining)
        ):
            num_bins = min(
                pending_bins,
                *(remaining[length] // count for length, count in lengths.items()),
            )
            plan.add_bins(list(lengths.elements()), num_bins)
            remaining.subtract(
                {length: count * num_bins for length, count in lengths.items()}
            )
            pending_bins -= num_bins
    return plan.add_best_fit_decreasing(remaining)


def solve_repeat_counts(
    combinations: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Solve for each combination's repeat count so that the class totals best approximate ``class_counts``.

    Class 0 marks an empty slot. This uses the Lawson-Hanson active-set method, whose solution has no
    more non-zero entries than there are classes, which keeps the rounding error small.
    """
    target = class_counts[1:]
    tolerance = 1e-9 * max(1.0, target.max())
    active = np.empty(0, np.int64)
    solution = np.empty(0)
    matrix = np.empty((len(target), 0))
    for _ in range(10 * len(class_counts)):
        gains = np.append(0.0, target - matrix @ solution)[combinations].sum(axis=1)
        gains[active] = 0
        best_index = gains.argmax()
        if gains[best_index] <= tolerance:
            break
        active = np.append(active, best_index)
        solution = np.append(solution, 0.0)
        matrix = np.column_stack(
            [
                matrix,
                np.bincount(combinations[best_index], minlength=len(class_counts))[1:],
            ]
        )
        while (
            unconstrained := np.linalg.solve(matrix.T @ matrix, matrix.T @ target)
        ).min() < 0:
            negative_indices = np.flatnonzero(unconstrained < 0)
            step_sizes = solution[negative_indices] / (
                solution[negative_indices] - unconstrained[negative_indices]
            )
            solution += step_sizes.min() * (unconstrained - solution)
            keep_mask = np.arange(len(active)) != negative_indices[step_sizes.argmin()]
            active = active[keep_mask]
            solution = np.maximum(solution[keep_mask], 0)
            matrix = matrix[:, keep_mask]
        solution = unconstrained
    return np.bincount(active, solution, len(combinations))


def _iter_integer_partitions(
    total: int, num_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into ``num_parts`` non-increasing integers between 0 and ``max_part``."""
    if num_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), -(-total // num_parts) - 1, -1):
        yield from (
            (first, *rest)
            for rest in _iter_integer_partitions(total - first, num_parts - 1, first)
        )


def _select_longest_remaining(
    class_ids: list[int],
    lengths_by_class: Mapping[int, list[int]],
    remaining: Counter[int],
) -> Counter[int] | None:
    """Select the longest remaining sequence length for each of ``class_ids``, or return None if a class is exhausted."""
    selected: Counter[int] = Counter()
    for class_id in class_ids:
        available = [
            length
            for length in lengths_by_class[class_id]
            if remaining[length] > selected[length]
        ]
        if not available:
            return None
        selected[available[-1]] += 1
    return selected
