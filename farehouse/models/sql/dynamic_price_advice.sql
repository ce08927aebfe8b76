WITH cells AS (
    SELECT source_iata, destination_iata, class, seasonality,
           list_max([day FOR day IN [0, 4, 8, 15, 31, 61, 121] IF day <= greatest(days_before_departure, 0)])
               AS window_start_days,
           list(total_fare_bdt ORDER BY total_fare_bdt) AS fares
    FROM fare_facts
    WHERE total_fare_bdt > 0
    GROUP BY ALL
),
tried AS (SELECT *, unnest(list_distinct(fares)) AS price FROM cells)
SELECT source_iata, destination_iata, class, seasonality, window_start_days, len(fares) AS record_count,
       fares[(len(fares) + 1) // 2] AS median_fare, list_sum(fares)::DECIMAL(22, 2) AS actual_revenue,
       price AS recommended_fare, len([fare FOR fare IN fares IF fare >= price]) AS bookings_floor,
       (price * bookings_floor)::DECIMAL(22, 2) AS revenue_floor, len(fares) >= 10 AS is_reliable
FROM tried
QUALIFY row_number() OVER (
    PARTITION BY source_iata, destination_iata, class, seasonality, window_start_days ORDER BY revenue_floor DESC, price
) = 1
