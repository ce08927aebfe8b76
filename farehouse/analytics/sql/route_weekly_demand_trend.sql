WITH weekly AS (
    SELECT source_iata, destination_iata, date_trunc('week', departure_date)::DATE AS booked_week,
           count(*) AS booked, sum(total_fare_bdt) AS fares
    FROM fare_facts
    GROUP BY ALL
),
calendar AS (
    SELECT source_iata, destination_iata,
           unnest(generate_series(min(booked_week), max(booked_week), INTERVAL 7 DAY))::DATE AS week_start
    FROM weekly
    GROUP BY source_iata, destination_iata
),
reach AS (SELECT *, booked_week + unnest([0, 7, 14, 21]) AS week_start FROM weekly)
SELECT source_iata, destination_iata, week_start,
       sum(if(booked_week = week_start, booked, 0))::BIGINT AS bookings,
       coalesce(sum(booked), 0)::BIGINT AS bookings_4w,
       ((sum(fares) * 1000)::BIGINT // bookings_4w * 0.001)::DECIMAL(12, 2) AS avg_fare_4w
FROM calendar LEFT JOIN reach USING (source_iata, destination_iata, week_start)
GROUP BY source_iata, destination_iata, week_start
