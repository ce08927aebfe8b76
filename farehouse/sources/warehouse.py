"""The pipeline's tables, stored under one root directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from farehouse import schemas
from farehouse.sources.tables import Table


class Warehouse:
    """Staging, quarantine, facts and the four KPI tables, plus the pipeline's audit and control tables.

    Supports a single writer and any number of readers. ``on_change`` is called with a table's name
    whenever its rows have changed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        on_change: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.tables: dict[str, Table] = {}
        self._on_change = on_change

        self.staging = self.table(schemas.STAGING)
        self.quarantine = self.table(schemas.QUARANTINE)
        self.facts = self.table(schemas.FACTS)
        self.airline_fares = self.table(schemas.AIRLINE_FARES)
        self.airline_bookings = self.table(schemas.AIRLINE_BOOKINGS)
        self.season_fares = self.table(schemas.SEASON_FARES)
        self.top_routes = self.table(schemas.TOP_ROUTES)

        self.validation_summaries = self.table(schemas.VALIDATION_SUMMARIES)
        self.rule_hits = self.table(schemas.RULE_HITS)
        self.id_ranges = self.table(schemas.ID_RANGES)
        self.processed_files = self.table(schemas.PROCESSED_FILES)
        self.fact_totals = self.table(schemas.FACT_TOTALS)

    def table(self, spec: schemas.TableSpec) -> Table:
        """Return the cached ``Table`` for ``spec``, whether or not it exists in storage yet."""
        if spec.name not in self.tables:
            self.tables[spec.name] = Table(
                self.spark, self.location, spec, self._on_change
            )
        return self.tables[spec.name]

    @property
    def staging_tables(self) -> list[Table]:
        return [self.staging, self.quarantine]

    @property
    def kpi_tables(self) -> list[Table]:
        return [
            self.airline_fares,
            self.airline_bookings,
            self.season_fares,
            self.top_routes,
        ]

    @property
    def analytics_tables(self) -> list[Table]:
        return [self.facts, *self.kpi_tables]
