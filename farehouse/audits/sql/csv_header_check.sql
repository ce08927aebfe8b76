WITH
-- include csv_fields,
-- include record_columns,
present AS (
    SELECT file_name, unnest(column_names) AS column_name,
           generate_subscripts(header, 1)::INTEGER AS field_position, unnest(header) AS raw_header
    FROM csv_headers
),
expected AS (SELECT file_name, unnest((SELECT list(column_name) FROM record_columns)) AS column_name FROM csv_files)
SELECT *, CASE WHEN field_position > min(field_position) OVER (PARTITION BY file_name, column_name) THEN 'repeated'
               WHEN column_name IN (FROM record_columns) THEN 'known' ELSE 'unknown' END AS status
FROM present
UNION ALL
SELECT *, 0, NULL, 'missing' FROM expected ANTI JOIN present USING (file_name, column_name)
