"""Bin packing that is planned from a histogram of item sizes and applied with Spark.

Items of the same size are interchangeable, as are identically filled bins. A plan therefore maps runs
of items to ranges of bins, and scales with the number of distinct sizes rather than the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from farehouse.llm import avl
from farehouse.llm.frames import add_group_row_number


class Run(NamedTuple):
    """An assignment of ``items`` of one ``size``, from ``first_rank`` on, to consecutive bins, ``per_bin`` each."""

    size: int
    first_rank: int
    items: int
    first_bin: int
    per_bin: int
    filled: int


class BinPlan:
    """A plan that assigns items to bins of a fixed ``capacity``."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.bins = 0
        self.runs: list[Run] = []
        self._placed: Counter[int] = Counter()
        self._by_room: avl.AvlNode | None = None

    def add_bins(self, sizes: Sequence[int], num_bins: int) -> None:
        """Add ``num_bins`` identical bins, each holding one item per entry in ``sizes``."""
        free_space = self.capacity
        for size in sizes:
            free_space = self._fill(size, 1, free_space, self.bins, num_bins)
        self._offer(free_space, self.bins, num_bins)
        self.bins += num_bins

    def add_best_fit_decreasing(self, histogram: Mapping[int, int]) -> BinPlan:
        """Assign each item, largest first, to the fullest bin it fits in, opening a new bin if there is none.

        Ties go to the lowest bin index. An item larger than the capacity gets its own bin.
        """
        for size, count in sorted(histogram.items(), reverse=True):
            while count:
                count -= self._fill_tightest(size, count)
        return self

    def _fill_tightest(self, size: int, count: int) -> int:
        """Fill the best-fit bin range evenly and return the number of items placed. A bin stays best fit until full."""
        best_fit, self._by_room = avl.pop_ceiling(self._by_room, (size,))
        free_space, first_bin, available_bins = best_fit or (
            self.capacity,
            self.bins,
            count,
        )
        per_bin = min(count, max(1, free_space // size))
        used_bins = min(available_bins, count // per_bin)
        self._offer(
            self._fill(size, per_bin, free_space, first_bin, used_bins),
            first_bin,
            used_bins,
        )
        if best_fit:
            self._offer(free_space, first_bin + used_bins, available_bins - used_bins)
        else:
            self.bins += used_bins
        return used_bins * per_bin

    def _fill(
        self, size: int, per_bin: int, free_space: int, first_bin: int, num_bins: int
    ) -> int:
        self.runs.append(
            Run(
                size,
                self._placed[size],
                per_bin * num_bins,
                first_bin,
                per_bin,
                self.capacity - free_space,
            )
        )
        self._placed[size] += per_bin * num_bins
        return free_space - size * per_bin

    def _offer(self, free_space: int, first_bin: int, num_bins: int) -> None:
        if free_space > 0 and num_bins:
            self._by_room = avl.insert(self._by_room, (free_space, first_bin, num_bins))


def compute_size_histogram(items: DataFrame) -> dict[int, int]:
    """Collect item counts by ``size`` to the driver. The caller must ensure ``size`` has low cardinality."""
    return dict(items.groupBy("size").count().collect())


def assign_bins(items: DataFrame, plan: BinPlan, order_by: Sequence[str]) -> DataFrame:
    """Add each item's ``bin`` and ``offset`` within that bin, based on its rank among items of the same ``size``."""
    columns = np.array(plan.runs, np.int64).reshape(-1, len(Run._fields)).T
    runs = items.sparkSession.createDataFrame(
        pa.table(list(columns), names=Run._fields)
    )
    return (
        add_group_row_number(items, "size", order_by, "rank")
        .join(broadcast(runs), "size")
        .filter("rank >= first_rank AND rank < first_rank + items")
        .selectExpr(
            *items.columns,
            "first_bin + (rank - first_rank) DIV per_bin AS bin",
            "filled + (rank - first_rank) % per_bin * size AS offset",
        )
    )
