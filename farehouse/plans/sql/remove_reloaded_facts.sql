SELECT flight_price_id, batch_id,
       first_value(flight_price_id) OVER copies AS kept_id, first_value(batch_id) OVER copies AS kept_batch_id
FROM fare_facts
WINDOW copies AS (
    PARTITION BY airline, source_iata, destination_iata, departure_date, departure_month, departure_year, class,
                 seasonality, is_peak_season, days_before_departure, base_fare_bdt, tax_surcharge_bdt, total_fare_bdt
    ORDER BY flight_price_id
)
QUALIFY batch_id IS DISTINCT FROM kept_batch_id
