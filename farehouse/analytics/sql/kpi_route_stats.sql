SELECT source_iata, destination_iata, source_iata || ' to ' || destination_iata AS route_name,
       count(*) AS booking_count,
       ((sum(total_fare_bdt) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt
FROM fare_facts
GROUP BY ALL
