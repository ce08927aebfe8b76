WITH facts AS (FROM fare_facts),
-- include kpis,
-- include stored_kpis
SELECT kpi, key_1, key_2,
       CASE WHEN stored.kpi IS NULL THEN 'missing' WHEN actual.kpi IS NULL THEN 'orphaned' ELSE 'stale' END AS problem,
       stored.row_count AS stored_count, actual.row_count AS actual_count,
       stored.avg_total_fare_bdt AS stored_avg_fare, actual.avg_total_fare_bdt AS actual_avg_fare
FROM stored_kpis AS stored FULL JOIN kpis AS actual USING (kpi, key_1, key_2)
WHERE problem != 'stale'
   OR stored_count IS DISTINCT FROM actual_count
   OR stored_avg_fare IS DISTINCT FROM actual_avg_fare
