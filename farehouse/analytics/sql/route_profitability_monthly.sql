WITH sold AS (
    SELECT airline, source_iata, destination_iata, departure_date, count(*) AS booked, sum(base_fare_bdt) AS revenue
    FROM fare_facts
    GROUP BY ALL
),
flown AS (
    SELECT airline, source_iata, destination_iata, departure_date, sum(seats) AS offered,
           sum(operating_cost_bdt) AS cost
    FROM flight_capacity
    WHERE seats > 0 AND operating_cost_bdt IS NOT NULL
    GROUP BY ALL
)
SELECT airline, source_iata, destination_iata, date_trunc('month', departure_date)::DATE AS month_start,
       coalesce(sum(booked), 0)::BIGINT AS bookings, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS revenue_bdt,
       coalesce(sum(offered), 0)::BIGINT AS seats, coalesce(sum(cost), 0)::DECIMAL(22, 2) AS cost_bdt,
       (coalesce(sum(revenue), 0) - sum(cost))::DECIMAL(22, 2) AS margin_bdt,
       coalesce(sum(booked), 0) / sum(offered) AS load_factor,
       sum(greatest(coalesce(offered, 0) - coalesce(booked, 0), 0))::BIGINT AS empty_seats,
       sum(greatest(coalesce(booked, 0) - coalesce(offered, 0), 0))::BIGINT AS uncovered_bookings
FROM sold FULL JOIN flown USING (airline, source_iata, destination_iata, departure_date)
GROUP BY ALL
