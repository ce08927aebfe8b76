-- include csv_fields,
-- records: the delivered records with their types and ids.
csv_well_formed AS (
    SELECT * EXCLUDE (
               departure_date_time, arrival_date_time, duration_hrs, base_fare_bdt, tax_surcharge_bdt,
               total_fare_bdt, days_before_departure
           ),
           regexp_extract(COLUMNS('_date_time$'), '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$'),
           regexp_extract(COLUMNS('_hrs$|_bdt$|^days_'), '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
    FROM csv_texts
),
records AS (
    SELECT row_number() OVER (ORDER BY file_name, source_row_number) AS id,
           airline, source, source_name, destination, destination_name,
           TRY_CAST(departure_date_time AS TIMESTAMP) AS departure_date_time,
           TRY_CAST(arrival_date_time AS TIMESTAMP) AS arrival_date_time,
           TRY_CAST(TRY_CAST(duration_hrs AS DECIMAL(30, 2)) AS DECIMAL(6, 2)) AS duration_hrs,
           stopovers, aircraft_type, class, booking_source,
           TRY_CAST(TRY_CAST(base_fare_bdt AS DECIMAL(30, 2)) AS DECIMAL(12, 2)) AS base_fare_bdt,
           TRY_CAST(TRY_CAST(tax_surcharge_bdt AS DECIMAL(30, 2)) AS DECIMAL(12, 2)) AS tax_surcharge_bdt,
           TRY_CAST(TRY_CAST(total_fare_bdt AS DECIMAL(30, 2)) AS DECIMAL(12, 2)) AS total_fare_bdt,
           seasonality,
           CASE WHEN TRY_CAST(days_before_departure AS DECIMAL(38, 26)) % 1 = 0
                THEN TRY_CAST(TRY_CAST(days_before_departure AS DECIMAL(30, 2)) AS INTEGER)
           END AS days_before_departure,
           TIMESTAMPTZ '2026-03-01 00:00:00+00' AS ingestion_timestamp,
           file_name, source_row_number
    FROM csv_well_formed
)
