WITH RECURSIVE legs AS (
    SELECT source_iata, destination_iata,
           ((sum(total_fare_bdt) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(22, 2) AS price
    FROM fare_facts
    WHERE class = 'Economy' AND source_iata != destination_iata
    GROUP BY ALL
    HAVING price > 0
),
paths(origin, target, fare, leg_count, fewest_legs) USING KEY (origin, target) AS (
    SELECT source_iata, destination_iata, price, 1, 1 FROM legs
    UNION ALL
    SELECT paths.origin, legs.destination_iata, min(paths.fare + legs.price)::DECIMAL(22, 2), paths.leg_count + 1,
           coalesce(known.fewest_legs, paths.leg_count + 1)
    FROM paths
    JOIN legs ON legs.source_iata = paths.target AND legs.destination_iata != paths.origin
    LEFT JOIN recurring.paths AS known ON known.origin = paths.origin AND known.target = legs.destination_iata
    WHERE known.fare IS NULL OR paths.fare + legs.price < known.fare
    GROUP BY ALL
)
SELECT origin AS source_iata, target AS destination_iata, fare AS cheapest_fare, leg_count AS cheapest_legs, fewest_legs
FROM paths
