WITH limits(column_name, max_length) AS (
    VALUES ('airline', 100), ('source', 10), ('source_name', 150), ('destination', 10), ('destination_name', 150),
           ('stopovers', 20), ('aircraft_type', 100), ('class', 50), ('booking_source', 100), ('seasonality', 50)
),
cells AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id, ingestion_timestamp, file_name, source_row_number))::VARCHAR
          FROM fare_staging)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
)
SELECT id, column_name, if(value IS NULL, 'missing', 'too_long') AS violation, length(value)::INTEGER AS text_length
FROM cells LEFT JOIN limits USING (column_name)
WHERE length(value) > max_length
   OR value IS NULL AND column_name NOT IN ('source_name', 'destination_name', 'aircraft_type', 'booking_source')
