WITH bookings AS (
    SELECT airline, total_fare_bdt, departure_date - days_before_departure AS booking_date,
           ((ingestion_timestamp AT TIME ZONE 'UTC')::DATE > booking_date + 7) IS TRUE AS is_late
    FROM fare_facts
)
SELECT airline, booking_date, count(*) FILTER (NOT is_late) AS on_time_bookings,
       count(*) FILTER (is_late) AS late_bookings,
       sum(if(is_late, 0, total_fare_bdt))::DECIMAL(22, 2) AS on_time_revenue
FROM bookings
GROUP BY ALL
