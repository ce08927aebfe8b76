WITH monthly AS (
    SELECT date_trunc('month', ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS load_month,
           source_iata, destination_iata, count(*) AS booking_count, sum(total_fare_bdt) AS fares
    FROM fare_facts
    WHERE ingestion_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT load_month, source_iata, destination_iata, (row_number() OVER ranking)::INTEGER AS route_rank, booking_count,
       ((fares * 1000)::BIGINT // booking_count * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt
FROM monthly
WINDOW ranking AS (PARTITION BY load_month ORDER BY booking_count DESC, source_iata, destination_iata)
QUALIFY route_rank <= 20
