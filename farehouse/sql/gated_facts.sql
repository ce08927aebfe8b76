-- gate and gated_facts: the verdict on all of staging, and the facts that it lets through.
-- include judged_staging,
-- include new_facts,
gate AS (
    SELECT count(*) AS total_rows,
           ((100000 * count(*) FILTER (NOT is_valid) // greatest(total_rows, 1))::BIGINT * 0.001)::DECIMAL(5, 2)
               AS invalid_pct,
           invalid_pct <= 90 AS passed
    FROM judged
),
gated_facts AS (FROM new_facts WHERE (SELECT passed FROM gate))
