WITH
-- include type_names,
described AS (
    SELECT 'staging' AS table_name, column_name, row_number() OVER () AS position, column_type, 0 AS row_count
    FROM (DESCRIBE SELECT *, true AS is_valid, '' AS validation_message FROM fare_staging)
    UNION ALL
    SELECT 'quarantine', column_name, row_number() OVER (), column_type, (SELECT count(*) FROM fare_quarantine)
    FROM (DESCRIBE fare_quarantine)
)
SELECT table_name, column_name, position::INTEGER AS column_position, data_type, row_count
FROM described JOIN type_names USING (column_type)
