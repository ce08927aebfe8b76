WITH offered AS (
    SELECT 'staging' AS load_name, id, count(*) AS row_count FROM fare_staging GROUP BY id
    UNION ALL
    SELECT 'corrections', id, count(*) FROM fare_corrections GROUP BY id
)
SELECT load_name, id, row_count, id IS NULL AS is_null_key, id IS NOT NULL AND row_count > 1 AS is_repeated, is_stored
FROM (SELECT *, EXISTS (FROM fare_facts WHERE flight_price_id = id) AS is_stored FROM offered)
WHERE is_null_key OR is_repeated OR is_stored
