SELECT seasonality, is_peak_season,
       ((sum(total_fare_bdt) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt,
       count(*) AS record_count, true AS refreshed
FROM fare_facts
GROUP BY ALL
UNION ALL
SELECT * EXCLUDE (last_updated), false
FROM stored_season_fares ANTI JOIN fare_facts USING (seasonality, is_peak_season)
