-- kpis: the rows of all four KPIs over facts.
kpi_totals AS (
    SELECT kpi, airline AS key_1, '' AS key_2, count(*) AS row_count,
           sum(total_fare_bdt) FILTER (kpi = 'airline_fares') AS fares
    FROM (SELECT *, unnest(['airline_fares', 'airline_bookings']) AS kpi FROM facts)
    GROUP BY ALL
    UNION ALL
    SELECT 'season_fares', seasonality, is_peak_season::VARCHAR, count(*), sum(total_fare_bdt)
    FROM facts
    GROUP BY ALL
    UNION ALL
    (SELECT 'top_routes', source_iata, destination_iata, count(*) AS bookings, sum(total_fare_bdt)
     FROM facts
     GROUP BY ALL
     ORDER BY bookings DESC, source_iata, destination_iata
     LIMIT 20)
),
kpis AS (
    SELECT * EXCLUDE (fares), ((fares * 1000)::BIGINT // row_count * 0.001)::DECIMAL(12, 2) AS avg_total_fare_bdt
    FROM kpi_totals
)
