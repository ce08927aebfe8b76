-- include csv_records,
-- include judged
