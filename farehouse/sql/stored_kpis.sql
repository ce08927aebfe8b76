-- stored_kpis: the rows of the four stored KPI tables.
stored_kpis AS (
    SELECT 'airline_fares' AS kpi, airline AS key_1, '' AS key_2, record_count AS row_count, avg_total_fare_bdt,
           last_updated
    FROM stored_airline_fares
    UNION ALL
    SELECT 'airline_bookings', airline, '', booking_count, NULL, last_updated
    FROM stored_airline_bookings
    UNION ALL
    SELECT 'season_fares', seasonality, is_peak_season::VARCHAR, record_count, avg_total_fare_bdt, last_updated
    FROM stored_season_fares
    UNION ALL
    SELECT 'top_routes', source_iata, destination_iata, booking_count, avg_total_fare_bdt, last_updated
    FROM stored_top_routes
)
