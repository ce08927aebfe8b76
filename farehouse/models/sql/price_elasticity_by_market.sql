WITH shown AS (
    SELECT *, 1 AS booked FROM fare_facts
    UNION ALL BY NAME
    SELECT DISTINCT *, 0 AS booked
    FROM fare_declined_offers
    WHERE source_iata || destination_iata || class || seasonality || days_before_departure IS NOT NULL
),
compared AS (
    SELECT *, ln(total_fare_bdt) - avg(ln(total_fare_bdt)) OVER alike AS markup, avg(booked) OVER alike AS usual
    FROM shown
    WHERE total_fare_bdt > 0
    WINDOW alike AS (
        PARTITION BY source_iata, destination_iata, class, seasonality,
            len([day FOR day IN [4, 8, 15, 31, 61, 121] IF day <= days_before_departure])
    )
),
markets AS (
    SELECT source_iata, destination_iata, class, count(*) AS offers, sum(booked)::BIGINT AS bookings,
           sum(markup * (booked - usual)) AS booked_markup,
           if(sum(markup * markup) > 1e-9 AND min(booked) < max(booked), sum(markup * markup), NULL) AS spread
    FROM compared
    GROUP BY ALL
)
SELECT * EXCLUDE (booked_markup, spread), booked_markup / spread * offers / bookings AS elasticity,
       sqrt((offers - bookings) / spread / bookings) AS standard_error,
       CASE WHEN offers >= 100 AND elasticity - 2 * standard_error > -1 THEN 'raise'
            WHEN offers >= 100 AND elasticity + 2 * standard_error < -1 THEN 'lower'
            ELSE 'hold' END AS advice
FROM markets
