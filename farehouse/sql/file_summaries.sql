-- file_summaries: the gate's verdict on each delivered file.
file_summaries AS (
    SELECT file_name, count(id) AS total_rows,
           count(id) FILTER (is_valid) AS valid_rows,
           count(id) FILTER (NOT is_valid) AS invalid_count,
           ((100000 * invalid_count // greatest(total_rows, 1))::BIGINT * 0.001)::DECIMAL(5, 2) AS invalid_pct,
           invalid_count > 0 AS quarantined, invalid_pct <= 90 AS passed
    FROM csv_files LEFT JOIN judged USING (file_name)
    GROUP BY file_name
)
