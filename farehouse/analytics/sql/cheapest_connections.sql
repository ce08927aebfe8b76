WITH
-- include judged_staging,
legs AS (FROM judged WHERE is_valid)
SELECT a.source AS origin, b.destination AS final_destination, a.class, a.departure_date_time::DATE AS travel_date,
       a.id AS first_id, b.id AS second_id, a.destination AS via, (a.fare + b.fare)::DECIMAL(22, 2) AS price_bdt
FROM legs AS a JOIN legs AS b
    ON b.source = a.destination AND b.class = a.class AND b.destination != a.source
    AND b.departure_date_time BETWEEN a.arrival_date_time + INTERVAL 1 HOUR AND a.arrival_date_time + INTERVAL 6 HOUR
QUALIFY row_number() OVER (
    PARTITION BY origin, final_destination, a.class, travel_date ORDER BY price_bdt, first_id, second_id
) = 1
