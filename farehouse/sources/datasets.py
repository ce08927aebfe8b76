"""Input datasets for the named queries. A dataset is a folder with one ``NAME.parquet`` per exported table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farehouse import schemas
from farehouse.schemas import (
    DATE,
    TIMESTAMP,
    INT,
    LONG,
    MONEY,
    RECORD,
    TEXT,
    Field,
    TableSpec,
)

_FLIGHT_FIELDS = (
    *(Field(name, TEXT) for name in ("airline", *schemas.ROUTE)),
    Field("departure_date", DATE),
)

TABLES = {
    "fare_csv_lines": TableSpec(
        "csv_lines",
        (Field("file_name", TEXT), Field("line_no", LONG), Field("line_text", TEXT)),
    ),
    "fare_staging": TableSpec("staging", schemas.STAGED_FIELDS),
    "fare_quarantine": schemas.QUARANTINE,
    "fare_corrections": TableSpec(
        "corrections",
        (
            Field("correction_id", LONG),
            Field("id", LONG),
            Field("corrected_at", TIMESTAMP),
            *RECORD.fields,
        ),
    ),
    "fare_facts": schemas.FACTS,
    "fare_declined_offers": TableSpec(
        "declined_offers",
        (
            Field("offer_id", LONG),
            *_FLIGHT_FIELDS,
            Field("class", TEXT),
            Field("seasonality", TEXT),
            Field("days_before_departure", INT),
            Field("total_fare_bdt", MONEY),
        ),
    ),
    "flight_capacity": TableSpec(
        "capacity",
        (
            Field("capacity_id", LONG),
            *_FLIGHT_FIELDS,
            Field("seats", INT),
            Field("operating_cost_bdt", MONEY),
        ),
    ),
    "stored_airline_fares": schemas.AIRLINE_FARES,
    "stored_airline_bookings": schemas.AIRLINE_BOOKINGS,
    "stored_season_fares": schemas.SEASON_FARES,
    "stored_top_routes": schemas.TOP_ROUTES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the dataset at ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(TABLES[name].schema).parquet(table_path(data_dir, name))
