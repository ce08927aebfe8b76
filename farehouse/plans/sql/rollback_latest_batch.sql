WITH latest AS (
    SELECT batch_id
    FROM fare_facts
    WHERE batch_id IS NOT NULL AND ingestion_timestamp IS NOT NULL
    ORDER BY ingestion_timestamp DESC, batch_id DESC
    LIMIT 1
),
marked AS (SELECT airline, if(batch_id = (FROM latest), NULL, total_fare_bdt) AS remaining_fare FROM fare_facts)
SELECT airline, (FROM latest) AS removed_batch_id,
       count(*) - count(remaining_fare) AS removed_rows, count(remaining_fare) AS record_count,
       ((sum(remaining_fare) * 1000)::BIGINT // record_count * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt
FROM marked
GROUP BY airline
