WITH routes AS (
    SELECT source_iata, destination_iata, source_iata || ' to ' || destination_iata AS route_name,
           count(*) AS booking_count,
           ((sum(total_fare_bdt) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt,
           sum(base_fare_bdt)::DECIMAL(22, 2) AS revenue_bdt
    FROM fare_facts
    GROUP BY ALL
)
SELECT *, (row_number() OVER ranking)::INTEGER AS revenue_rank,
       sum(revenue_bdt) OVER ranking / nullif(sum(revenue_bdt) OVER (), 0) AS cumulative_share
FROM routes
WINDOW ranking AS (ORDER BY revenue_bdt DESC, source_iata, destination_iata)
