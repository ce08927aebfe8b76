WITH
-- include judged_deliveries,
-- include new_facts,
facts AS (FROM new_facts),
-- include kpis
SELECT * FROM kpis
