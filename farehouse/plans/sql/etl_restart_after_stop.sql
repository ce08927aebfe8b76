WITH
-- include judged_deliveries,
-- include new_facts,
facts AS (FROM new_facts),
-- include kpis,
table_names AS (
    SELECT unnest([
        'staging', 'quarantine', 'facts', 'airline_fares', 'airline_bookings', 'season_fares', 'top_routes'
    ]) AS table_name
),
stored AS (
    SELECT if(is_valid, 'staging', 'quarantine') AS stored_in, total_fare_bdt AS amount, NULL AS counted FROM judged
    UNION ALL
    SELECT 'facts', total_fare_bdt, NULL FROM facts
    UNION ALL
    SELECT kpi, avg_total_fare_bdt, row_count FROM kpis
)
SELECT table_name, count(stored_in) AS row_count, count(stored_in) AS distinct_keys,
       sum(amount)::DECIMAL(22, 2) AS amount_sum, sum(counted)::BIGINT AS counted_facts
FROM table_names LEFT JOIN stored ON stored_in = table_name
GROUP BY table_name
