WITH shares AS (
    SELECT source_iata, destination_iata, airline, count(*) AS bookings,
           count(*) / sum(count(*)) OVER (PARTITION BY source_iata, destination_iata) AS share
    FROM fare_facts
    GROUP BY source_iata, destination_iata, airline
)
SELECT source_iata, destination_iata, sum(bookings)::BIGINT AS booking_count, count(*) AS airline_count,
       first(airline ORDER BY bookings DESC, airline) AS leader, max(share) AS leader_share,
       sum(share * share) AS concentration
FROM shares
GROUP BY ALL
