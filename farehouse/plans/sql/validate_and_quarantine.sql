WITH
-- include judged_staging
SELECT id, is_valid, validation_message, if(is_valid, 'staging', 'quarantine') AS stored_in,
       validation_message[:500] AS quarantine_reason_summary,
       if(is_valid, NULL, 'run_a') AS batch_id,
       if(is_valid, NULL, TIMESTAMPTZ '2026-03-01 00:00:00+00') AS quarantine_timestamp
FROM judged
