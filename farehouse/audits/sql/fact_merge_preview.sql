WITH
-- include judged_staging,
-- include new_facts,
stored AS (
    FROM (SELECT flight_price_id, COLUMNS(* EXCLUDE (flight_price_id, ingestion_timestamp, batch_id))::VARCHAR
          FROM fare_facts)
    UNPIVOT (stored_value FOR column_name IN (COLUMNS(* EXCLUDE (flight_price_id))))
),
staged AS (
    FROM (SELECT flight_price_id, COLUMNS(* EXCLUDE (flight_price_id, ingestion_timestamp, batch_id))::VARCHAR
          FROM new_facts)
    UNPIVOT (staged_value FOR column_name IN (COLUMNS(* EXCLUDE (flight_price_id))))
)
SELECT * FROM stored JOIN staged USING (flight_price_id, column_name) WHERE stored_value != staged_value
