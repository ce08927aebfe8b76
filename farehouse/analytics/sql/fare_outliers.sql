WITH medians AS (
    SELECT source_iata, destination_iata, class,
           list(total_fare_bdt ORDER BY total_fare_bdt)[(count(*) + 1) // 2] AS median_fare
    FROM fare_facts
    GROUP BY ALL
    HAVING count(*) >= 10
)
SELECT flight_price_id, source_iata, destination_iata, class, total_fare_bdt, median_fare,
       if(total_fare_bdt > 3 * median_fare, 'high', 'low') AS direction
FROM fare_facts JOIN medians USING (source_iata, destination_iata, class)
WHERE total_fare_bdt > 3 * median_fare OR 3 * total_fare_bdt < median_fare
