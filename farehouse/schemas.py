"""Schemas for the fare record and the pipeline's tables: types, keys and column constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
HOURS = DecimalType(6, 2)
PERCENT = DecimalType(5, 2)
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


@dataclass(frozen=True)
class Field:
    """A column definition. ``required`` and ``max_length`` are enforced by validation, not by Parquet."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    header: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, ordered columns and primary key."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


# The delivery schema: one booking per row, with each column's CSV header and constraints.
RECORD = TableSpec(
    "record",
    (
        Field("airline", TEXT, required=True, max_length=100, header="Airline"),
        Field("source", TEXT, required=True, max_length=10, header="Source"),
        Field("source_name", TEXT, max_length=150, header="Source Name"),
        Field("destination", TEXT, required=True, max_length=10, header="Destination"),
        Field("destination_name", TEXT, max_length=150, header="Destination Name"),
        Field(
            "departure_date_time",
            TIMESTAMP_NTZ,
            required=True,
            header="Departure Date & Time",
        ),
        Field(
            "arrival_date_time",
            TIMESTAMP_NTZ,
            required=True,
            header="Arrival Date & Time",
        ),
        Field("duration_hrs", HOURS, required=True, header="Duration (hrs)"),
        Field("stopovers", TEXT, required=True, max_length=20, header="Stopovers"),
        Field("aircraft_type", TEXT, max_length=100, header="Aircraft Type"),
        Field("class", TEXT, required=True, max_length=50, header="Class"),
        Field("booking_source", TEXT, max_length=100, header="Booking Source"),
        Field("base_fare_bdt", MONEY, required=True, header="Base Fare (BDT)"),
        Field(
            "tax_surcharge_bdt", MONEY, required=True, header="Tax & Surcharge (BDT)"
        ),
        Field("total_fare_bdt", MONEY, required=True, header="Total Fare (BDT)"),
        Field("seasonality", TEXT, required=True, max_length=50, header="Seasonality"),
        Field(
            "days_before_departure", INT, required=True, header="Days Before Departure"
        ),
    ),
)

FACT_KEY = "flight_price_id"
AIRLINE = ("airline",)
SEASON = ("seasonality", "is_peak_season")
ROUTE = ("source_iata", "destination_iata")
ROUTE_CLASS = (*ROUTE, "class")

# A record with its id and lineage columns, before the validation result is added.
STAGED_FIELDS = (
    Field("id", LONG, required=True),
    *RECORD.fields,
    Field("ingestion_timestamp", TIMESTAMP),
    Field("file_name", TEXT),
    Field("source_row_number", LONG),
)

STAGING = TableSpec(
    "staging",
    (*STAGED_FIELDS, Field("is_valid", BOOLEAN), Field("validation_message", TEXT)),
    key=("id",),
)

QUARANTINE = TableSpec(
    "quarantine",
    (
        *STAGING.fields,
        Field("quarantine_timestamp", TIMESTAMP),
        Field("quarantine_reason_summary", TEXT),
        Field("batch_id", TEXT),
        Field("quarantine_notes", TEXT),
    ),
    key=("id",),
)

FACTS = TableSpec(
    "facts",
    (
        Field("flight_price_id", LONG, required=True),
        Field("airline", TEXT, required=True, max_length=100),
        Field("source_iata", TEXT, required=True, max_length=10),
        Field("destination_iata", TEXT, required=True, max_length=10),
        Field("departure_date", DATE, required=True),
        Field("departure_month", INT, required=True),
        Field("departure_year", INT, required=True),
        Field("class", TEXT, required=True, max_length=50),
        Field("seasonality", TEXT, required=True, max_length=50),
        Field("is_peak_season", BOOLEAN, required=True),
        Field("days_before_departure", INT, required=True),
        Field("base_fare_bdt", MONEY, required=True),
        Field("tax_surcharge_bdt", MONEY, required=True),
        Field("total_fare_bdt", MONEY, required=True),
        Field("ingestion_timestamp", TIMESTAMP),
        Field("batch_id", TEXT, max_length=1000),
    ),
    key=(FACT_KEY,),
)

# A fact's business columns, excluding its key and load metadata.
FACT_CONTENT = tuple(
    name
    for name in FACTS.columns
    if name not in (FACT_KEY, "ingestion_timestamp", "batch_id")
)

_MEAN_FARE = Field("avg_total_fare_bdt", MONEY)
_LAST_UPDATED = Field("last_updated", TIMESTAMP)

AIRLINE_FARES = TableSpec(
    "airline_fares",
    (Field("airline", TEXT), _MEAN_FARE, Field("record_count", LONG), _LAST_UPDATED),
    key=AIRLINE,
)

AIRLINE_BOOKINGS = TableSpec(
    "airline_bookings",
    (Field("airline", TEXT), Field("booking_count", LONG), _LAST_UPDATED),
    key=AIRLINE,
)

SEASON_FARES = TableSpec(
    "season_fares",
    (
        Field("seasonality", TEXT),
        Field("is_peak_season", BOOLEAN),
        _MEAN_FARE,
        Field("record_count", LONG),
        _LAST_UPDATED,
    ),
    key=SEASON,
)

TOP_ROUTES = TableSpec(
    "top_routes",
    (
        Field("source_iata", TEXT),
        Field("destination_iata", TEXT),
        Field("route_name", TEXT),
        Field("booking_count", LONG),
        _MEAN_FARE,
        _LAST_UPDATED,
    ),
    key=ROUTE,
)

KPI_TABLES = (AIRLINE_FARES, AIRLINE_BOOKINGS, SEASON_FARES, TOP_ROUTES)

# Additive aggregates used to compute the KPIs. ``grain`` identifies which key columns a row uses.
FACT_TOTALS = TableSpec(
    "fact_totals",
    (
        Field("grain", TEXT),
        Field("airline", TEXT),
        Field("seasonality", TEXT),
        Field("is_peak_season", BOOLEAN),
        Field("source_iata", TEXT),
        Field("destination_iata", TEXT),
        Field("bookings", LONG),
        Field("fare_sum", MONEY_TOTAL),
    ),
)

# One row per batch, or one per file when the quality gate is applied to each file separately.
VALIDATION_SUMMARIES = TableSpec(
    "validation_summaries",
    (
        Field("batch_id", TEXT),
        Field("file_name", TEXT),
        Field("total_rows", LONG),
        Field("valid_rows", LONG),
        Field("invalid_count", LONG),
        Field("invalid_pct", PERCENT),
        Field("quarantined", BOOLEAN),
        Field("passed", BOOLEAN),
    ),
)

RULE_HITS = TableSpec(
    "rule_hits",
    (
        Field("batch_id", TEXT),
        Field("rule_no", INT),
        Field("message", TEXT),
        Field("flagged_rows", LONG),
        Field("only_rule_rows", LONG),
    ),
    key=("batch_id", "rule_no"),
)

# The id range allocated to each batch, starting at ``first_id``. Re-ingesting a batch increments ``attempt``.
ID_RANGES = TableSpec(
    "id_ranges",
    (
        Field("batch_id", TEXT),
        Field("attempt", INT),
        Field("first_id", LONG),
        Field("record_count", LONG),
    ),
)

PROCESSED_FILES = TableSpec(
    "processed_files",
    (
        Field("file_name", TEXT),
        Field("batch_id", TEXT),
        Field("processed_at", TIMESTAMP),
        Field("record_count", LONG),
    ),
    key=("file_name",),
)
