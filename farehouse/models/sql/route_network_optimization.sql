WITH
-- include judged_staging,
months AS (
    SELECT last_day(departure_date) AS month_end, count(*) OVER (PARTITION BY month_end) AS size FROM fare_facts
),
as_of AS (SELECT max(month_end) FROM months WHERE 2 * size >= (SELECT median(size) FROM months)),
bookings AS (
    SELECT airline, source_iata, destination_iata, total_fare_bdt, NULL AS flight_on_sale,
           floor(((FROM as_of) - departure_date) / 365) AS periods_ago
    FROM fare_facts
    UNION ALL
    SELECT airline, source, destination, NULL, departure_date_time, NULL FROM judged WHERE is_valid
),
services AS (
    SELECT airline, source_iata, destination_iata,
           count(*) FILTER (periods_ago = 0) AS recent, count(*) FILTER (periods_ago = 1) AS previous,
           coalesce(sum(total_fare_bdt) FILTER (periods_ago = 0), 0) AS revenue,
           count(flight_on_sale) AS upcoming, nullif(count(DISTINCT flight_on_sale), 0) AS flights
    FROM bookings
    GROUP BY ALL
),
airlines AS (
    SELECT airline, avg(nullif(recent, 0)) AS usual_bookings, sum(upcoming) / sum(flights) AS usual_load,
           flatten(list([source_iata, destination_iata]) FILTER (recent > 0)) AS stations
    FROM services
    GROUP BY airline
),
openings AS (
    SELECT source_iata, destination_iata, sum(recent) / (count(*) + 1) AS expected_bookings,
           ((sum(revenue) * 1000)::BIGINT // (count(*) + 1) * 0.001)::DECIMAL(22, 2) AS revenue
    FROM services
    WHERE recent > 0 AND source_iata != destination_iata
    GROUP BY ALL
)
SELECT airline, source_iata, destination_iata,
       CASE WHEN recent >= 5 AND recent > previous AND upcoming / flights > usual_load THEN 'increase'
            WHEN previous >= 5 AND 2 * recent <= previous AND (recent < usual_bookings) IS NOT FALSE AND upcoming < 5
                THEN 'drop' END AS action,
       recent AS recent_bookings, previous AS previous_bookings, upcoming / flights AS bookings_per_flight,
       revenue::DECIMAL(22, 2) AS revenue_at_stake_bdt, NULL AS expected_bookings
FROM services JOIN airlines USING (airline)
WHERE action IS NOT NULL
UNION ALL
SELECT airline, source_iata, destination_iata, 'add', NULL, NULL, NULL, revenue, expected_bookings
FROM openings
JOIN airlines ON list_has_all(stations, [source_iata, destination_iata])
ANTI JOIN services USING (airline, source_iata, destination_iata)
WHERE expected_bookings >= greatest(5, usual_bookings)
