WITH numbers AS (
    SELECT file_name, source_row_number AS number, count(*) AS copies
    FROM fare_staging
    WHERE file_name IS NOT NULL AND source_row_number >= 1
    GROUP BY ALL
),
repeated AS (
    SELECT *, number - row_number() OVER (PARTITION BY file_name ORDER BY number) AS stretch
    FROM numbers
    WHERE copies > 1
)
SELECT file_name, lag(number, 1, 0) OVER (PARTITION BY file_name ORDER BY number) + 1 AS first_row,
       number - 1 AS last_row, 'missing' AS problem, 0 AS staged_rows
FROM numbers
QUALIFY first_row <= last_row
UNION ALL
SELECT file_name, min(number), max(number), 'repeated', sum(copies)::BIGINT
FROM repeated
GROUP BY file_name, stretch
