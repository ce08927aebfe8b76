WITH records AS (
    FROM fare_corrections
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY corrected_at DESC NULLS LAST, correction_id DESC) = 1
),
-- include judged,
outcomes AS (
    SELECT *, CASE WHEN id NOT IN (SELECT id FROM fare_quarantine) THEN 'not_quarantined'
                   WHEN is_valid THEN 'released' ELSE 'still_invalid' END AS outcome
    FROM judged
)
SELECT id, correction_id, outcome,
       if(outcome = 'still_invalid', validation_message, NULL) AS validation_message,
       if(outcome = 'released', fare, NULL)::DECIMAL(12, 2) AS total_fare_bdt
FROM outcomes
