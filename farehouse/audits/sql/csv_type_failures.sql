WITH
-- include csv_records,
texts AS (
    FROM (SELECT file_name, source_row_number, COLUMNS('_date_time$|_hrs$|_bdt$|^days_') FROM csv_texts)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_name, source_row_number))))
),
typed AS (
    FROM (SELECT file_name, source_row_number, COLUMNS('_date_time$|_hrs$|_bdt$|^days_')::VARCHAR FROM records)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_name, source_row_number))))
)
SELECT file_name, column_name, count(*) AS record_count,
       count(*) - count(text) AS absent_count, count(text) - count(value) AS unreadable_count,
       count(*) FILTER (TRY_CAST(text AS DECIMAL(38, 26)) != TRY_CAST(value AS DECIMAL(38, 26))) AS rounded_count
FROM texts JOIN typed USING (file_name, source_row_number, column_name)
GROUP BY ALL
