WITH routes AS (
    SELECT source_iata, destination_iata, count(*) AS traffic
    FROM fare_facts
    WHERE source_iata != destination_iata
    GROUP BY ALL
),
connections AS (
    SELECT inbound.source_iata, onward.destination_iata, onward.source_iata AS via,
           least(inbound.traffic, onward.traffic) AS strength
    FROM routes AS inbound JOIN routes AS onward ON inbound.destination_iata = onward.source_iata
)
SELECT source_iata, destination_iata, count(*) AS via_count, sum(strength)::BIGINT AS total_strength,
       first(via ORDER BY strength DESC, via) AS best_via
FROM connections ANTI JOIN routes USING (source_iata, destination_iata)
WHERE source_iata != destination_iata
GROUP BY ALL
