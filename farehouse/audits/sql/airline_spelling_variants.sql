WITH spellings AS (SELECT airline, count(*) AS record_count, sum(total_fare_bdt) AS fares FROM fare_facts GROUP BY ALL)
SELECT airline, record_count,
       first_value(airline) OVER (carrier ORDER BY record_count DESC, airline) AS main_spelling,
       (sum(record_count) OVER carrier)::BIGINT AS carrier_count,
       ((sum(fares) OVER carrier * 1000)::BIGINT // carrier_count * 0.001)::DECIMAL(12, 2) AS carrier_avg_fare
FROM spellings
WINDOW carrier AS (PARTITION BY regexp_replace(trim(lower(nfc_normalize(airline)), ' '), ' +', ' ', 'g'))
