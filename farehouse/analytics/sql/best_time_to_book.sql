WITH windows AS (
    SELECT source_iata, destination_iata, class, is_peak_season,
           list_max([day FOR day IN [0, 4, 8, 15, 31, 61, 121] IF day <= greatest(days_before_departure, 0)])
               AS window_start_days,
           count(*) AS window_bookings,
           ((sum(total_fare_bdt) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS window_avg_fare,
           sum(total_fare_bdt) AS fares
    FROM fare_facts
    GROUP BY ALL
)
SELECT * EXCLUDE (fares),
       ((sum(fares) OVER market * 1000)::BIGINT // (sum(window_bookings) OVER market)::BIGINT * 0.001)::DECIMAL(12, 2)
           AS overall_avg_fare,
       count(*) FILTER (window_bookings >= 5) OVER market AS qualifying_windows
FROM windows
WINDOW market AS (PARTITION BY source_iata, destination_iata, class, is_peak_season)
QUALIFY window_bookings >= 5
    AND row_number() OVER (market ORDER BY window_bookings < 5, window_avg_fare, window_start_days) = 1
