WITH
-- include judged_deliveries,
-- include file_summaries
SELECT *, if(passed, valid_rows, 0) AS facts_loaded FROM file_summaries
