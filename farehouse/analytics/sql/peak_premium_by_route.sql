WITH totals AS (
    SELECT source_iata, destination_iata, class, is_peak_season, count(*) AS bookings, sum(total_fare_bdt) AS fares
    FROM fare_facts
    GROUP BY ALL
)
SELECT source_iata, destination_iata, class, peak.bookings AS peak_bookings, offpeak.bookings AS offpeak_bookings,
       ((peak.fares * 1000)::BIGINT // peak.bookings * 0.001)::DECIMAL(12, 2) AS peak_avg_fare,
       ((offpeak.fares * 1000)::BIGINT // offpeak.bookings * 0.001)::DECIMAL(12, 2) AS offpeak_avg_fare,
       (peak.fares / peak.bookings) / nullif(offpeak.fares / offpeak.bookings, 0) AS peak_ratio
FROM totals AS peak JOIN totals AS offpeak USING (source_iata, destination_iata, class)
WHERE peak.is_peak_season AND NOT offpeak.is_peak_season
