WITH
-- include judged_staging
SELECT date_trunc('hour', ingestion_timestamp AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS total_rows, count(*) FILTER (NOT is_valid) AS invalid_count,
       ((100000 * invalid_count // total_rows)::BIGINT * 0.001)::DECIMAL(5, 2) AS invalid_pct,
       invalid_pct > 90 AS alert
FROM judged
WHERE ingestion_timestamp IS NOT NULL
GROUP BY hour_start
