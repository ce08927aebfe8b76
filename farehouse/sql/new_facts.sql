-- new_facts: the valid rows of judged, enriched.
new_facts AS (
    SELECT id AS flight_price_id, airline, source AS source_iata, destination AS destination_iata,
           departure_date_time::DATE AS departure_date,
           month(departure_date_time)::INTEGER AS departure_month,
           year(departure_date_time)::INTEGER AS departure_year,
           class, seasonality, seasonality IN ('Winter Holidays', 'Eid') AS is_peak_season,
           days_before_departure, base_fare_bdt, tax_surcharge_bdt, fare::DECIMAL(12, 2) AS total_fare_bdt,
           TIMESTAMPTZ '2026-03-01 00:00:00+00' AS ingestion_timestamp, 'run_a' AS batch_id
    FROM judged
    WHERE is_valid
)
