WITH
-- include judged_staging
SELECT count(*) AS total_rows, count(*) FILTER (is_valid) AS valid_rows,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       ((100000 * invalid_count // greatest(total_rows, 1))::BIGINT * 0.001)::DECIMAL(5, 2) AS invalid_pct,
       invalid_count > 0 AS quarantined, invalid_pct <= 90 AS passed
FROM judged
