records AS (FROM fare_staging),
-- include judged
