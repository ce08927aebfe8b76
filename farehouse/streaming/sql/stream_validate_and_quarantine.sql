WITH
-- include judged_staging
SELECT id, if(is_valid, 'clean', 'quarantine') AS stored_in, validation_message, file_name, source_row_number
FROM judged
