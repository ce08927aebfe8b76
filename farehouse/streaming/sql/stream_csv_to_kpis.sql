WITH
-- include judged_deliveries,
-- include file_summaries
SELECT airline, ((sum(fare) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt,
       count(*) AS record_count
FROM judged JOIN file_summaries USING (file_name)
WHERE is_valid AND passed
GROUP BY ALL
