WITH outcomes AS (
    SELECT batch_id, ingestion_timestamp AS stored_at, true AS loaded FROM fare_facts
    UNION ALL
    SELECT batch_id, quarantine_timestamp, false FROM fare_quarantine
),
batches AS (
    SELECT batch_id, min(stored_at) AS batch_time, count(*) AS all_rows,
           count(*) FILTER (loaded) AS loaded_rows, count(*) FILTER (NOT loaded) AS quarantined_rows
    FROM outcomes
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
)
SELECT * EXCLUDE (all_rows),
       ((100000 * quarantined_rows // all_rows)::BIGINT * 0.001)::DECIMAL(5, 2) AS invalid_pct,
       ((100000 * sum(quarantined_rows) OVER earlier // sum(all_rows) OVER earlier)::BIGINT * 0.001)::DECIMAL(5, 2)
           AS baseline_pct,
       CASE WHEN invalid_pct > 90 THEN 'critical' WHEN invalid_pct > 2 * baseline_pct THEN 'warning' ELSE 'ok' END
           AS alert
FROM batches
WINDOW earlier AS (ORDER BY batch_time NULLS LAST, batch_id ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
