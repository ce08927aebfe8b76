"""Transform valid staging records into fact rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from farehouse.functions.dates import audit_timestamp, date_parts
from farehouse.functions.fares import PEAK_SEASONS, peak_season_flag
from farehouse.functions.money import recompute_total
from farehouse.schemas import FACTS

# Maps staging column names to fact column names where they differ.
FACT_COLUMN_MAPPING = {
    "id": "flight_price_id",
    "source": "source_iata",
    "destination": "destination_iata",
}


def enrich(df: DataFrame, peak_seasons: Sequence[str] = PEAK_SEASONS) -> DataFrame:
    """Add departure date parts and the peak season flag, and recompute the total fare as base plus tax."""
    date, month, year = date_parts(col("departure_date_time"))
    return df.withColumns(
        {
            "departure_date": date,
            "departure_month": month,
            "departure_year": year,
            "is_peak_season": peak_season_flag(col("seasonality"), peak_seasons),
            "total_fare_bdt": recompute_total("base_fare_bdt", "tax_surcharge_bdt"),
        }
    )


def add_batch_metadata(
    df: DataFrame, batch_id: Column | str, now: datetime
) -> DataFrame:
    """Set ``batch_id`` and overwrite the staging ``ingestion_timestamp`` with the load time."""
    return df.withColumns(
        {"ingestion_timestamp": audit_timestamp(now), "batch_id": lit(batch_id)}
    )


def project_fact(enriched_df: DataFrame) -> DataFrame:
    """Rename, select and order columns to match the fact table schema."""
    return enriched_df.withColumnsRenamed(FACT_COLUMN_MAPPING).select(*FACTS.columns)
