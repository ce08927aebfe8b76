WITH directed AS (
    SELECT least(source_iata, destination_iata) AS airport_a, greatest(source_iata, destination_iata) AS airport_b,
           CASE WHEN source_iata < destination_iata THEN total_fare_bdt END AS outbound_fare,
           CASE WHEN source_iata > destination_iata THEN total_fare_bdt END AS return_fare
    FROM fare_facts
    WHERE source_iata != destination_iata
)
SELECT airport_a, airport_b, count(outbound_fare) AS outbound_bookings, count(return_fare) AS return_bookings,
       ((sum(outbound_fare) * 1000)::BIGINT // outbound_bookings * 0.001)::DECIMAL(12, 2) AS outbound_avg_fare,
       ((sum(return_fare) * 1000)::BIGINT // return_bookings * 0.001)::DECIMAL(12, 2) AS return_avg_fare,
       (outbound_bookings - return_bookings) / count(*) AS imbalance
FROM directed
GROUP BY airport_a, airport_b
