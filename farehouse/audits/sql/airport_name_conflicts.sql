WITH mentions AS (
    SELECT source AS airport_code, source_name AS name FROM fare_staging
    UNION ALL
    SELECT destination, destination_name FROM fare_staging
),
main_names AS (
    SELECT airport_code, name AS main_name
    FROM mentions
    WHERE name IS NOT NULL
    GROUP BY airport_code, name
    QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY count(*) DESC, name) = 1
)
SELECT airport_code, count(*) AS mentions, count(*) - count(name) AS unnamed_mentions,
       count(DISTINCT name) AS distinct_names, main_name, count(*) FILTER (name != main_name) AS conflicting_mentions
FROM mentions LEFT JOIN main_names USING (airport_code)
WHERE airport_code IS NOT NULL
GROUP BY ALL
