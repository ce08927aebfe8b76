"""Track batch state: reserved id ranges and the processing stage of staged rows.

Merges, corrections and other loads overwrite the batch id on the rows they write, so replays identify
rows by id range instead: a row came from a batch if its id is in any range ever reserved for that batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farehouse.runs import Run
from farehouse.schemas import FACT_KEY
from farehouse.sources.tables import Segment
from farehouse.sources.warehouse import Warehouse

# Processing stages of a staging segment. Rows in the last two are excluded from all loads.
INGESTED = "ingested"
VALIDATED = "validated"
FAILED_GATE = "failed gate"
ROLLED_BACK = "rolled back"


class StageOrderError(LookupError):
    """Raised when a job is started for a batch that is unknown or hasn't completed the previous stage."""


@dataclass(frozen=True)
class BatchIds:
    """Id ranges reserved for a batch's latest attempt (``current``) and for all its attempts (``ever``)."""

    attempts: int
    current: Sequence[range]
    ever: Sequence[range]

    @property
    def is_replay(self) -> bool:
        return self.attempts > 1

    @property
    def is_empty(self) -> bool:
        """Whether the batch is known to have no records."""
        return self.attempts > 0 and not any(self.current)


def in_id_ranges(key: str, ranges: Sequence[range]) -> Column:
    """Check whether the id column ``key`` falls within any of ``ranges``."""
    return reduce(
        or_,
        (col(key).between(ids.start, ids.stop - 1) for ids in set(ranges) if ids),
        lit(False),
    )


def get_batch_ids(warehouse: Warehouse, batch_id: str) -> BatchIds:
    """Return the id ranges reserved for a batch. An unknown batch has no ranges."""
    table = warehouse.id_ranges
    rows = (
        table.read().filter(col("batch_id") == batch_id).collect()
        if table.exists()
        else []
    )
    reserved = [
        (row.attempt, range(row.first_id, row.first_id + row.record_count))
        for row in sorted(rows)
    ]
    latest = max((attempt for attempt, _ in reserved), default=0)
    return BatchIds(
        latest,
        [ids for attempt, ids in reserved if attempt == latest],
        [ids for _, ids in reserved],
    )


def reserve_ids(
    warehouse: Warehouse, batch_id: str, record_count: int, anew: bool = True
) -> int:
    """Reserve an id range for a batch and return its first id.

    If ``anew`` is true, start a new attempt covering all records; otherwise extend the current attempt.
    New ranges start after the highest id in use. A replay reuses its previous range unless it needs
    more ids and later ones are already taken.
    """
    batch_ids = get_batch_ids(warehouse, batch_id)
    first_id = _get_max_id(warehouse) + 1
    if anew and batch_ids.current:
        start = batch_ids.current[0].start
        stop = max(ids.stop for ids in batch_ids.ever if ids.start == start)
        if start + record_count <= stop or first_id <= stop:
            first_id = start
    values = (batch_id, max(1, batch_ids.attempts + anew), first_id, record_count)
    reservation_df = warehouse.spark.range(1, numPartitions=1).select(*map(lit, values))
    warehouse.id_ranges.append(
        reservation_df.toDF(*warehouse.id_ranges.spec.columns), batch_id
    )
    return first_id


def register_empty_batch(warehouse: Warehouse, batch_id: str) -> None:
    """Register a batch that has no records yet, so that its downstream stages succeed as no-ops."""
    if not get_batch_ids(warehouse, batch_id).attempts:
        reserve_ids(warehouse, batch_id, 0)


def get_batch_fact_keys(
    warehouse: Warehouse, facts: DataFrame, run: Run, ids: BatchIds
) -> DataFrame:
    """Return the keys of ``facts`` that originated in a batch, regardless of which job last wrote them.

    Facts released from quarantine by a correction are excluded: they have no staging row and belong to the correction.
    """
    batch_df = facts.filter(in_id_ranges(FACT_KEY, ids.ever) | run.owns_row())
    staged = (
        warehouse.staging.read()
        .filter(in_id_ranges("id", ids.current))
        .select(col("id").alias(FACT_KEY))
    )
    released = batch_df.filter(
        in_id_ranges(FACT_KEY, ids.current) & ~run.owns_row()
    ).join(staged, FACT_KEY, "left_anti")
    return batch_df.select(FACT_KEY).join(released, FACT_KEY, "left_anti")


def filter_loadable_segments(segments: Sequence[Segment]) -> list[Segment]:
    """Return the staging segments that have neither failed the quality gate nor been rolled back."""
    return [
        segment
        for segment in segments
        if segment.stage not in (FAILED_GATE, ROLLED_BACK)
    ]


def compact_tables(warehouse: Warehouse) -> None:
    """Compact small loads in every table, except for the latest batch and batches pending validation.

    A compacted batch can still be replayed or rolled back because its id ranges are retained.
    """
    staged = warehouse.staging.segments()
    pending_loads = {
        segment.load for segment in staged if segment.stage in (None, INGESTED)
    }
    for table in warehouse.tables.values():
        latest_loads = (
            [seg.load for seg in segments if seg.load][-1:]
            for segments in (staged, table.segments())
        )
        table.compact(keep_loads=pending_loads.union(*latest_loads) - {None})


def _get_max_id(warehouse: Warehouse) -> int:
    """Return the highest reserved or stored id.

    Only attached or externally supplied rows can exceed the reserved ids, so Parquet statistics skip all others.
    """
    max_reserved = 0
    if warehouse.id_ranges.segments():
        (max_reserved,) = (
            warehouse.id_ranges.read()
            .selectExpr("max(first_id + record_count - 1)")
            .first()
        )
    tables = [*warehouse.staging_tables, warehouse.facts]
    key_dfs = [
        table.read().select(*table.spec.key) for table in tables if table.segments()
    ]
    if not key_dfs:
        return max_reserved
    ids_df = reduce(DataFrame.union, key_dfs).toDF("id")
    (max_stored,) = (
        ids_df.filter(col("id") > max_reserved if max_reserved else lit(True))
        .agg(F.max("id"))
        .first()
    )
    return max_reserved if max_stored is None else max_stored
