WITH offers AS (
    SELECT source_iata, destination_iata, class, airline, count(*) AS bookings,
           ((sum(total_fare_bdt) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS price
    FROM fare_facts
    GROUP BY ALL
)
SELECT a.airline AS airline_a, b.airline AS airline_b, count(*) AS shared_markets,
       count(*) FILTER (a.price < b.price) AS a_cheaper, count(*) FILTER (b.price < a.price) AS b_cheaper,
       count(*) FILTER (a.price = b.price) AS equal_price,
       sum(a.bookings)::BIGINT AS a_bookings, sum(b.bookings)::BIGINT AS b_bookings
FROM offers AS a JOIN offers AS b USING (source_iata, destination_iata, class)
WHERE a.airline < b.airline
GROUP BY ALL
