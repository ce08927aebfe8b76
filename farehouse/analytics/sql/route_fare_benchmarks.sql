WITH sorted AS (
    SELECT source_iata, destination_iata, class, count(*) AS n,
           list(total_fare_bdt ORDER BY total_fare_bdt) AS fares,
           first(airline ORDER BY total_fare_bdt, airline) AS lowest_fare_airline
    FROM fare_facts
    GROUP BY ALL
)
SELECT source_iata, destination_iata, class, n AS record_count, fares[1] AS min_fare,
       fares[ceil(25 * n / 100)::BIGINT] AS p25_fare, fares[ceil(50 * n / 100)::BIGINT] AS median_fare,
       fares[ceil(75 * n / 100)::BIGINT] AS p75_fare, fares[ceil(90 * n / 100)::BIGINT] AS p90_fare,
       fares[n] AS max_fare, lowest_fare_airline
FROM sorted
