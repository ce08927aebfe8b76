SELECT airline, ((sum(total_fare_bdt) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt,
       count(*) AS record_count
FROM fare_facts
GROUP BY ALL
