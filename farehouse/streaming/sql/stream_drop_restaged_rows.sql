SELECT id, file_name, source_row_number, airline, total_fare_bdt, count(*) OVER same_record AS copies
FROM fare_staging
WINDOW same_record AS (
    PARTITION BY file_name, source_row_number, CASE WHEN file_name IS NULL OR source_row_number IS NULL THEN id END
)
QUALIFY id = min(id) OVER same_record
