"""Run metadata and business settings for jobs."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from farehouse.functions.csv_text import COMMON_TIME_FORMATS, TimeFormat
from farehouse.functions.fares import PEAK_SEASONS
from farehouse.operators.kpis import TOP_ROUTE_COUNT
from farehouse.operators.quality import MAX_INVALID_PCT
from farehouse.operators.rules import RuleSet, standard_rules


@dataclass(frozen=True)
class Policy:
    """Business settings.

    For non-standard source files, ``time_format`` is one Spark datetime pattern or several to try in order,
    and ``multiline`` allows line breaks inside quoted fields and carriage returns as line endings.
    """

    rules: RuleSet = standard_rules
    max_invalid_pct: Decimal = MAX_INVALID_PCT
    peak_seasons: tuple[str, ...] = PEAK_SEASONS
    top_route_count: int = TOP_ROUTE_COUNT
    time_format: TimeFormat = None
    multiline: bool = False


DEFAULT_POLICY = Policy()
MIXED_EXPORTS_POLICY = Policy(time_format=COMMON_TIME_FORMATS, multiline=True)


@dataclass(frozen=True)
class Run:
    """A job run. ``time`` is set once, so all rows it writes share the same audit timestamp across retries.

    With ``per_file``, each source file is a separate batch named ``<batch_id>/<file name>``.
    """

    batch_id: str
    time: datetime = field(default_factory=lambda: datetime.now(UTC))
    policy: Policy = DEFAULT_POLICY
    per_file: bool = False

    def batch_of_row(self) -> Column:
        """Return the batch id expression for a staged row."""
        return (
            concat(lit(f"{self.batch_id}/"), "file_name")
            if self.per_file
            else lit(self.batch_id)
        )

    def owns_row(self) -> Column:
        """Return a predicate matching rows whose ``batch_id`` belongs to this run."""
        batch_id = col("batch_id")
        is_file_batch = batch_id.startswith(f"{self.batch_id}/") & lit(self.per_file)
        return batch_id.isNotNull() & ((batch_id == self.batch_id) | is_file_batch)
