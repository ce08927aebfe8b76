SELECT airline, class, seasonality, departure_year, count(*) AS booking_count,
       sum(total_fare_bdt)::DECIMAL(22, 2) AS revenue_bdt,
       ((sum(total_fare_bdt) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt,
       count(DISTINCT (source_iata, destination_iata)) AS route_count
FROM fare_facts
GROUP BY CUBE (airline, class, seasonality, departure_year)
HAVING count(*) > 0
