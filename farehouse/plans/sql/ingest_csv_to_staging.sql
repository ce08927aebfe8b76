WITH
-- include csv_records
SELECT *, true AS is_valid, NULL::VARCHAR AS validation_message FROM records
