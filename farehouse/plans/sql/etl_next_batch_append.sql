WITH
-- include judged_deliveries,
earlier AS (
    FROM (
        SELECT 'facts' AS table_name, batch_id, flight_price_id AS id, total_fare_bdt FROM fare_facts
        UNION ALL
        SELECT 'quarantine', batch_id, id, total_fare_bdt FROM fare_quarantine
    )
    WHERE batch_id IS DISTINCT FROM 'run_a'
),
afterwards AS (
    FROM earlier
    UNION ALL
    SELECT if(is_valid, 'facts', 'quarantine'), 'run_a', id + (SELECT coalesce(max(id), 0) FROM earlier),
           if(is_valid, fare, total_fare_bdt)
    FROM judged
)
SELECT table_name, batch_id, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(total_fare_bdt)::DECIMAL(22, 2) AS total_fare_sum
FROM afterwards
GROUP BY ALL
