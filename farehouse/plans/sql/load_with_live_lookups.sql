WITH
-- include gated_facts,
facts AS (
    SELECT *, unnest(['before', 'validated', 'loaded']) AS stage FROM fare_facts
    UNION ALL BY NAME
    SELECT *, 'loaded' AS stage FROM gated_facts ANTI JOIN fare_facts USING (flight_price_id)
),
staging AS (SELECT *, unnest(if(is_valid, ['before', 'validated', 'loaded'], ['before'])) AS stage FROM judged),
rejected AS (FROM judged WHERE NOT is_valid),
quarantine AS (
    SELECT id, total_fare_bdt, quarantine_timestamp, quarantine_reason_summary,
           unnest(if(id IN (SELECT id FROM rejected), ['before'], ['before', 'validated', 'loaded'])) AS stage
    FROM fare_quarantine
    UNION ALL
    SELECT id, total_fare_bdt, TIMESTAMPTZ '2026-03-01 00:00:00+00', validation_message, unnest(['validated', 'loaded'])
    FROM rejected
),
kinds AS (
    SELECT 'facts' AS table_name, unnest(['all', 'route', 'departure', 'season', 'airline']) AS lookup_name
    UNION ALL
    SELECT 'staging', unnest(['all', 'route', 'departure', 'season'])
    UNION ALL
    SELECT 'quarantine', unnest(['all', 'time', 'reason'])
),
lookups AS (SELECT *, unnest(['before', 'validated', 'loaded']) AS stage FROM kinds),
found AS (
    SELECT stage, 'facts' AS table_name, flight_price_id AS id, total_fare_bdt, unnest([
        'all',
        CASE WHEN source_iata = 'VJS' AND destination_iata = 'TTH' THEN 'route' END,
        CASE WHEN strftime(departure_date, '%Y-%m') = '2025-12' THEN 'departure' END,
        CASE WHEN seasonality = 'Eid' THEN 'season' END,
        CASE WHEN airline = 'Air Nafojorn' THEN 'airline' END
    ]) AS lookup_name
    FROM facts
    UNION ALL
    SELECT stage, 'staging', id, total_fare_bdt, unnest([
        'all',
        CASE WHEN source = 'VJS' AND destination = 'TTH' THEN 'route' END,
        CASE WHEN strftime(departure_date_time, '%Y-%m') = '2025-12' THEN 'departure' END,
        CASE WHEN seasonality = 'Eid' THEN 'season' END
    ])
    FROM staging
    UNION ALL
    SELECT stage, 'quarantine', id, total_fare_bdt, unnest([
        'all',
        CASE WHEN quarantine_timestamp >= TIMESTAMPTZ '2025-08-01 00:00:00+00' THEN 'time' END,
        CASE WHEN starts_with(quarantine_reason_summary, '; Invalid duration') THEN 'reason' END
    ])
    FROM quarantine
)
SELECT stage, table_name, lookup_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
       sum(total_fare_bdt)::DECIMAL(22, 2) AS total_fare_sum
FROM lookups LEFT JOIN found USING (stage, table_name, lookup_name)
GROUP BY ALL
