WITH
-- include judged_staging,
-- include new_facts
SELECT *, if(flight_price_id IN (SELECT flight_price_id FROM fare_facts), 'updated', 'inserted') AS merge_action
FROM new_facts
UNION ALL
SELECT *, 'kept' FROM fare_facts ANTI JOIN new_facts USING (flight_price_id)
