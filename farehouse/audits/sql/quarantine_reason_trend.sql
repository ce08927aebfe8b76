WITH quarantined AS (
    SELECT date_trunc('month', quarantine_timestamp AT TIME ZONE 'UTC')::DATE AS quarantine_month,
           count(*) OVER (PARTITION BY quarantine_month) AS month_rows,
           list_distinct([piece FOR piece IN string_split(validation_message, '; ') IF piece != '']) AS pieces,
           quarantine_notes
    FROM fare_quarantine
),
by_reason AS (SELECT *, unnest(if(len(pieces) > 0, pieces, ['unknown'])) AS reason FROM quarantined)
SELECT quarantine_month, reason, count(*) AS row_count,
       count(*) FILTER (coalesce(len(pieces), 0) <= 1) AS sole_reason_rows,
       count(*) FILTER (coalesce(quarantine_notes, '') = '') AS unreviewed_rows,
       count(*) / month_rows AS share_of_month
FROM by_reason
GROUP BY quarantine_month, reason, month_rows
