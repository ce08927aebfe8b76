WITH lookups AS (
    SELECT 'facts' AS table_name, unnest(['all', 'route', 'departure', 'season', 'airline']) AS lookup_name
    UNION ALL
    SELECT 'staging', unnest(['all', 'route', 'departure', 'season'])
    UNION ALL
    SELECT 'quarantine', unnest(['all', 'time', 'reason'])
),
found AS (
    SELECT 'facts' AS table_name, flight_price_id AS id, total_fare_bdt, unnest([
        'all',
        CASE WHEN source_iata = 'VJS' AND destination_iata = 'TTH' THEN 'route' END,
        CASE WHEN strftime(departure_date, '%Y-%m') = '2025-12' THEN 'departure' END,
        CASE WHEN seasonality = 'Eid' THEN 'season' END,
        CASE WHEN airline = 'Air Nafojorn' THEN 'airline' END
    ]) AS lookup_name
    FROM fare_facts
    UNION ALL
    SELECT 'staging', id, total_fare_bdt, unnest([
        'all',
        CASE WHEN source = 'VJS' AND destination = 'TTH' THEN 'route' END,
        CASE WHEN strftime(departure_date_time, '%Y-%m') = '2025-12' THEN 'departure' END,
        CASE WHEN seasonality = 'Eid' THEN 'season' END
    ])
    FROM fare_staging
    UNION ALL
    SELECT 'quarantine', id, total_fare_bdt, unnest([
        'all',
        CASE WHEN strftime(quarantine_timestamp AT TIME ZONE 'UTC', '%Y-%m') = '2025-08' THEN 'time' END,
        CASE WHEN starts_with(quarantine_reason_summary, '; Invalid duration') THEN 'reason' END
    ])
    FROM fare_quarantine
)
SELECT table_name, lookup_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(total_fare_bdt)::DECIMAL(22, 2) AS total_fare_sum
FROM lookups LEFT JOIN found USING (table_name, lookup_name)
GROUP BY ALL
