WITH loads AS (
    SELECT airline, (ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS loaded_on,
           count(*) AS bookings, sum(total_fare_bdt) AS fares
    FROM fare_facts
    WHERE ingestion_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT airline, load_day, sum(if(loaded_on = load_day, bookings, 0))::BIGINT AS new_records,
       sum(bookings)::BIGINT AS record_count,
       ((sum(fares) * 1000)::BIGINT // record_count * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt
FROM loads JOIN (SELECT DISTINCT loaded_on AS load_day FROM loads) ON loaded_on <= load_day
GROUP BY airline, load_day
