-- record_columns: the names of the 17 columns of a fare record.
record_columns AS (
    SELECT column_name
    FROM (DESCRIBE SELECT * EXCLUDE (id, ingestion_timestamp, file_name, source_row_number) FROM fare_staging)
)
