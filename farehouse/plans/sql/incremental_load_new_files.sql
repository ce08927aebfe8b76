WITH
-- include csv_fields,
stored AS (SELECT id, file_name FROM fare_staging UNION ALL SELECT id, file_name FROM fare_quarantine),
taken AS (
    SELECT file_name, if(file_name < 'fares_2026-02-15', 1, 2) AS loaded_in_run
    FROM csv_files ANTI JOIN stored USING (file_name)
),
appended AS (
    SELECT file_name,
           (SELECT coalesce(max(id), 0) FROM stored) + row_number() OVER (ORDER BY file_name, source_row_number) AS id
    FROM csv_texts SEMI JOIN taken USING (file_name)
)
SELECT file_name, loaded_in_run, count(id) AS rows_appended, min(id) AS first_id, max(id) AS last_id
FROM csv_files LEFT JOIN taken USING (file_name) LEFT JOIN appended USING (file_name)
GROUP BY ALL
