-- judged: the rows of records, with the rules that each breaks and the verdict.
checked AS (
    SELECT *,
           airline IS NULL OR source IS NULL OR destination IS NULL
               OR base_fare_bdt + tax_surcharge_bdt + total_fare_bdt IS NULL AS breaks_1,
           (least(base_fare_bdt, total_fare_bdt) > 0 AND tax_surcharge_bdt >= 0) IS FALSE AS breaks_2,
           (duration_hrs > 0 AND duration_hrs <= 40) IS FALSE AS breaks_3,
           (days_before_departure BETWEEN 0 AND 365) IS FALSE AS breaks_4,
           (departure_date_time < arrival_date_time) IS FALSE AS breaks_5,
           departure_date_time IS NULL OR arrival_date_time IS NULL OR duration_hrs IS NULL
               OR stopovers IS NULL OR class IS NULL OR seasonality IS NULL OR days_before_departure IS NULL
               OR (greatest(length(source), length(destination)) > 10
                   OR length(stopovers) > 20
                   OR greatest(length(class), length(seasonality)) > 50
                   OR greatest(length(airline), length(aircraft_type), length(booking_source)) > 100
                   OR greatest(length(source_name), length(destination_name)) > 150) IS TRUE AS breaks_6
    FROM records
),
judged AS (
    SELECT *,
           nullif(concat(
               CASE WHEN breaks_1 THEN '; Missing required column values' END,
               CASE WHEN breaks_2 THEN '; Negative or zero fare' END,
               CASE WHEN breaks_3 THEN '; Invalid duration' END,
               CASE WHEN breaks_4 THEN '; Days before departure out of range' END,
               CASE WHEN breaks_5 THEN '; Departure after arrival' END,
               CASE WHEN breaks_6 THEN '; Schema constraint violated' END
           ), '') AS validation_message,
           validation_message IS NULL AS is_valid,
           base_fare_bdt + tax_surcharge_bdt AS fare
    FROM checked
)
