WITH
-- include judged_staging,
rules(rule_no, message) AS (
    VALUES (1, 'Missing required column values'), (2, 'Negative or zero fare'), (3, 'Invalid duration'),
           (4, 'Days before departure out of range'), (5, 'Departure after arrival'), (6, 'Schema constraint violated')
)
SELECT rule_no, message, count(id) AS flagged_rows,
       count(*) FILTER (validation_message = '; ' || message) AS only_rule_rows
FROM rules LEFT JOIN judged ON contains(validation_message, message)
GROUP BY ALL
