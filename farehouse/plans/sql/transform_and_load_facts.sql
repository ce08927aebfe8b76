WITH
-- include judged_staging,
-- include new_facts
SELECT * FROM new_facts ANTI JOIN fare_facts USING (flight_price_id)
