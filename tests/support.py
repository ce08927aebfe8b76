"""Shared test data builders and assertion helpers. All airlines, airports and fares are fictional."""

import csv
import io
import math
from datetime import UTC, date, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farehouse.runs import Run
from farehouse.schemas import RECORD
from farehouse.sources.datasets import TABLES, table_path

NOW = datetime(2026, 5, 4, 3, 2, 1, tzinfo=UTC)
RUN = Run("first", NOW)
HEADERS = [field.header for field in RECORD.fields]

VALID_RECORD = {
    "airline": "Alpha Air",
    "source": "AAA",
    "source_name": "Aston, Main",
    "destination": "BBB",
    "destination_name": "Bay",
    "departure_date_time": datetime(2025, 3, 1, 8),
    "arrival_date_time": datetime(2025, 3, 1, 9),
    "duration_hrs": Decimal("1.00"),
    "stopovers": "Direct",
    "aircraft_type": "Type 1",
    "class": "Economy",
    "booking_source": "Online",
    "base_fare_bdt": Decimal("1000.00"),
    "tax_surcharge_bdt": Decimal("150.00"),
    "total_fare_bdt": Decimal("1150.00"),
    "seasonality": "Regular",
    "days_before_departure": 30,
}


def make_record(**changes):
    """Return ``VALID_RECORD`` with the given overrides. ``cabin`` is an alias for the ``class`` column."""
    return VALID_RECORD | {
        "class" if name == "cabin" else name: value for name, value in changes.items()
    }


def make_invalid_record(**changes):
    return make_record(base_fare_bdt=Decimal(-5), **changes)


def make_fact(
    fact_id,
    fare="100.00",
    route=("AAA", "BBB"),
    day=date(2025, 3, 1),
    cabin="Economy",
    **changes,
):
    return {
        "flight_price_id": fact_id,
        "airline": "Alpha Air",
        "source_iata": route[0],
        "destination_iata": route[1],
        "departure_date": day,
        "departure_month": day.month,
        "departure_year": day.year,
        "class": cabin,
        "seasonality": "Regular",
        "is_peak_season": False,
        "days_before_departure": 30,
        "base_fare_bdt": Decimal(fare),
        "tax_surcharge_bdt": Decimal(0),
        "total_fare_bdt": Decimal(fare),
        "ingestion_timestamp": NOW,
        "batch_id": "old",
    } | changes


def to_csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def to_csv_lines(records, columns=RECORD.columns):
    headers = dict(zip(RECORD.columns, HEADERS, strict=True))
    header_line = to_csv_line(headers.get(name, name) for name in columns)
    return [
        header_line,
        *(to_csv_line(record.get(name) for name in columns) for record in records),
    ]


def write_csv(path, records, columns=RECORD.columns):
    path.write_text("\n".join(to_csv_lines(records, columns)) + "\n", encoding="utf-8")
    return str(path)


def make_arrow_table(spec, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spec.schema))


def make_df(spark, spec, rows):
    """Create a DataFrame with the schema of ``spec``. Missing fields default to null."""
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def write_dataset(data_dir, **tables):
    """Write a Parquet dataset. Tables that aren't provided are written empty."""
    for name, spec in TABLES.items():
        pq.write_table(
            make_arrow_table(spec, tables.get(name, [])),
            table_path(data_dir, name),
            row_group_size=250,
        )
    return str(data_dir)


def values(df_or_table, *columns):
    """Collect a DataFrame or table in sorted order: values for one column, or tuples for several (default: all)."""
    df = df_or_table.read() if hasattr(df_or_table, "spec") else df_or_table
    rows = sorted_rows(df.select(*(columns or df.columns)).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def snapshot_warehouse(warehouse):
    """Return all rows of the seven staging and analytics tables, keyed by table name."""
    return {
        table.spec.name: values(table)
        for table in [*warehouse.staging_tables, *warehouse.analytics_tables]
    }


def count_scanned_rows(df):
    """Execute a filter-only DataFrame and return the number of rows output by its file scans."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted_rows(actual), sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def sorted_rows(table):
    def sort_key(row):
        exact_key = [
            (value is None, 0 if value is None or isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    def to_utc(column):
        is_tz_aware = pa.types.is_timestamp(column.type) and column.type.tz
        return column.cast(pa.timestamp("us", "UTC")) if is_tz_aware else column

    return sorted(
        zip(*(to_utc(column).to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )
