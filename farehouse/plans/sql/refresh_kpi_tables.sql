WITH facts AS (FROM fare_facts),
-- include kpis,
-- include stored_kpis
SELECT *, TIMESTAMPTZ '2026-03-01 00:00:00+00' AS last_updated FROM kpis
UNION ALL
SELECT * FROM stored_kpis ANTI JOIN kpis USING (kpi, key_1, key_2)
