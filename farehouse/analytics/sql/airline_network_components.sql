WITH RECURSIVE links AS (
    SELECT airline, source_iata AS here, destination_iata AS there FROM fare_facts
    UNION
    SELECT airline, destination_iata, source_iata FROM fare_facts
),
reachable AS (
    SELECT airline, here AS airport_code, here FROM links
    UNION
    SELECT airline, airport_code, there FROM reachable JOIN links USING (airline, here)
)
SELECT airline, airport_code, min(here) AS component, count(*) AS component_size
FROM reachable
GROUP BY ALL
