WITH
-- include judged_staging
SELECT class, stopovers, booking_source, count(*) AS record_count,
       ((sum(fare) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(22, 2) AS avg_fare,
       sum(fare) / sum(duration_hrs) AS fare_per_hour, sum(tax_surcharge_bdt) / sum(fare) AS tax_share
FROM judged
WHERE is_valid
GROUP BY ALL
