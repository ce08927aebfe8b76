WITH
-- include judged_staging,
-- include new_facts,
both_tables AS (
    SELECT airline, total_fare_bdt AS old_fare, NULL AS new_fare FROM fare_facts
    UNION ALL
    SELECT airline, NULL, total_fare_bdt FROM new_facts
    UNION ALL
    SELECT airline, NULL, total_fare_bdt FROM fare_facts WHERE NOT EXISTS (FROM new_facts)
)
SELECT airline,
       count(old_fare) AS rows_before,
       ((sum(old_fare) * 1000)::BIGINT // rows_before * 0.001)::DECIMAL(12, 2) AS avg_fare_before,
       count(new_fare) AS rows_after,
       ((sum(new_fare) * 1000)::BIGINT // rows_after * 0.001)::DECIMAL(12, 2) AS avg_fare_after
FROM both_tables
GROUP BY airline
