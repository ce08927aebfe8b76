WITH
-- include judged_staging,
flights AS (
    SELECT DISTINCT airline, source, destination, departure_date_time, arrival_date_time FROM judged WHERE is_valid
),
changes AS (
    SELECT airline, departure_date_time AS moment, 1 AS change FROM flights
    UNION ALL
    SELECT airline, arrival_date_time, -1 FROM flights
),
levels AS (SELECT *, sum(change) OVER (PARTITION BY airline ORDER BY moment) AS airborne FROM changes)
SELECT airline, count(*) // 2 AS flight_count, max(airborne)::BIGINT AS peak_flights,
       first(moment ORDER BY airborne DESC, moment) AS peak_at
FROM levels
GROUP BY airline
