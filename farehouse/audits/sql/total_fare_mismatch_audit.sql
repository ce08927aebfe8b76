WITH
-- include judged_staging
SELECT airline, booking_source, count(*) AS record_count,
       count(*) FILTER (total_fare_bdt > fare) AS overstated_rows,
       count(*) FILTER (total_fare_bdt < fare) AS understated_rows,
       sum(total_fare_bdt - fare)::DECIMAL(22, 2) AS net_gap_bdt,
       max(abs(total_fare_bdt - fare))::DECIMAL(22, 2) AS largest_gap_bdt
FROM judged
WHERE is_valid
GROUP BY ALL
