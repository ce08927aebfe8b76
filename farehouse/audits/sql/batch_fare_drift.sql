WITH ranked AS (
    SELECT total_fare_bdt AS fare, 10 * count(*) OVER (ORDER BY total_fare_bdt) // count(*) OVER () AS tenths
    FROM fare_facts
),
cuts AS (SELECT min(fare) AS cut FROM ranked JOIN range(1, 10) AS deciles(k) ON tenths >= k GROUP BY k),
banded AS (SELECT batch_id, (SELECT count(*) FROM cuts WHERE cut < total_fare_bdt) AS band FROM fare_facts),
counts AS (
    SELECT batch_id, each_band, count(*) AS record_count, count(*) FILTER (band = each_band) AS in_band
    FROM (SELECT *, unnest(range(10)) AS each_band FROM banded)
    GROUP BY ALL
),
shares AS (
    SELECT batch_id, record_count, (in_band + 1) / (record_count + 10) AS p,
           (sum(in_band) OVER same_band + 1) / (sum(record_count) OVER same_band + 10) AS q
    FROM counts
    WINDOW same_band AS (PARTITION BY each_band)
)
SELECT batch_id, record_count, sum((p - q) * ln(p / q)) AS stability_index, stability_index > 0.2 AS drifted
FROM shares
GROUP BY batch_id, record_count
