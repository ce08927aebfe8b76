WITH offers AS (
    SELECT (source_iata, destination_iata, class, seasonality) AS market, airline,
           count(*) AS bookings, sum(total_fare_bdt) AS fares
    FROM fare_facts
    GROUP BY ALL
),
compared AS (
    SELECT own.*, sum(rival.fares) / sum(rival.bookings) AS benchmark
    FROM offers AS own LEFT JOIN offers AS rival ON own.market = rival.market AND own.airline != rival.airline
    GROUP BY ALL
)
SELECT airline, sum(bookings)::BIGINT AS record_count,
       sum(if(benchmark IS NULL, 0, bookings))::BIGINT AS compared_rows,
       sum(fares) FILTER (benchmark IS NOT NULL) / nullif(sum(bookings * benchmark), 0) AS price_index,
       (price_index < 0.85) IS TRUE AS is_budget
FROM compared
GROUP BY airline
