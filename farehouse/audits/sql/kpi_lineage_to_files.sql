WITH
-- include judged_staging,
per_file AS (
    SELECT airline, file_name,
           count(*) FILTER (is_valid) AS valid_rows, count(*) FILTER (NOT is_valid) AS rejected_rows,
           min(source_row_number) FILTER (is_valid) AS first_row, max(source_row_number) FILTER (is_valid) AS last_row,
           coalesce(sum(fare) FILTER (is_valid), 0) AS fares
    FROM judged
    GROUP BY ALL
),
per_airline AS (SELECT airline, sum(valid_rows)::BIGINT AS all_rows, sum(fares) AS all_fares FROM per_file GROUP BY ALL)
SELECT per_file.* EXCLUDE (fares),
       ((all_fares * 1000)::BIGINT // nullif(all_rows, 0) * 0.001)::DECIMAL(22, 2) AS airline_avg_fare,
       (((all_fares - fares) * 1000)::BIGINT // nullif(all_rows - valid_rows, 0) * 0.001)::DECIMAL(22, 2)
           AS avg_without_file
FROM per_file JOIN per_airline USING (airline)
