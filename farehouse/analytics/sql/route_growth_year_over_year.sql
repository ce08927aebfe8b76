WITH years AS (SELECT DISTINCT departure_year FROM fare_facts),
fares AS (
    SELECT source_iata, destination_iata, departure_year, total_fare_bdt AS fare, NULL AS previous_fare FROM fare_facts
    UNION ALL
    SELECT source_iata, destination_iata, departure_year + 1, NULL, total_fare_bdt FROM fare_facts
)
SELECT source_iata, destination_iata, departure_year,
       count(fare) AS bookings, count(previous_fare) AS previous_bookings,
       ((sum(fare) * 1000)::BIGINT // bookings * 0.001)::DECIMAL(12, 2) AS avg_fare,
       ((sum(previous_fare) * 1000)::BIGINT // previous_bookings * 0.001)::DECIMAL(12, 2) AS previous_avg_fare,
       bookings / nullif(previous_bookings, 0) AS booking_ratio,
       CASE WHEN previous_bookings = 0 THEN 'new' WHEN bookings = 0 THEN 'discontinued' ELSE 'continued' END AS status
FROM fares
WHERE departure_year IN (FROM years) AND departure_year - 1 IN (FROM years)
GROUP BY source_iata, destination_iata, departure_year
