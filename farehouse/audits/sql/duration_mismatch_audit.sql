WITH
-- include judged_staging,
gaps AS (
    SELECT source, destination,
           (duration_hrs * 3600000000)::BIGINT - (epoch_us(arrival_date_time) - epoch_us(departure_date_time)) AS micros
    FROM judged
    WHERE is_valid
)
SELECT source, destination, count(*) AS record_count, count(*) FILTER (abs(micros) > 60000000) AS mismatched_rows,
       min(micros) / 60000000 AS lowest_gap_minutes, max(micros) / 60000000 AS highest_gap_minutes,
       mismatched_rows > 1 AND max(micros) - min(micros) <= 60000000 AS is_constant_offset
FROM gaps
GROUP BY source, destination
HAVING mismatched_rows > 0
