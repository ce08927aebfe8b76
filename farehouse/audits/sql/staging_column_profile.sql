WITH
-- include record_columns,
cells AS (
    FROM (SELECT COLUMNS(* EXCLUDE (id, ingestion_timestamp, file_name, source_row_number))::VARCHAR FROM fare_staging)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT column_name, count(*) AS frequency,
           if(column_name LIKE '%date_time', value[:19], value) AS shown,
           (if(regexp_matches(column_name, '_hrs$|_bdt$|^days_'), TRY_CAST(value AS DECIMAL(12, 2)), 0), value) AS place
    FROM cells
    GROUP BY column_name, value
)
SELECT column_name, ((SELECT count(*) FROM fare_staging) - coalesce(sum(frequency), 0))::BIGINT AS null_count,
       count(shown) AS distinct_count,
       first(shown ORDER BY place) AS min_value, last(shown ORDER BY place) AS max_value,
       first(shown ORDER BY frequency DESC, place) AS top_value, coalesce(max(frequency), 0) AS top_count
FROM record_columns LEFT JOIN counted USING (column_name)
GROUP BY column_name
