WITH leaders AS (
    SELECT source_iata, destination_iata, count(*) AS bookings, sum(total_fare_bdt) AS fares
    FROM fare_facts
    GROUP BY ALL
    ORDER BY bookings DESC, source_iata, destination_iata
    LIMIT 20
),
stored AS (SELECT source_iata, destination_iata, booking_count, true AS was_stored FROM stored_top_routes)
SELECT source_iata, destination_iata,
       CASE WHEN bookings IS NULL THEN 'dropped' WHEN was_stored THEN 'stayed' ELSE 'entered' END AS movement,
       stored.booking_count AS old_booking_count, bookings AS booking_count,
       ((fares * 1000)::BIGINT // bookings * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt
FROM leaders FULL JOIN stored USING (source_iata, destination_iata)
