WITH
-- include csv_records
SELECT coalesce(strftime(departure_date_time, '%Y-%m'), 'unknown') AS departure_month,
       count(*) AS record_count, count(DISTINCT airline) AS airlines,
       coalesce(sum(base_fare_bdt), 0)::DECIMAL(22, 2) AS base_fare_sum,
       coalesce(sum(length(source_name)), 0)::BIGINT AS name_chars
FROM records
GROUP BY ALL
