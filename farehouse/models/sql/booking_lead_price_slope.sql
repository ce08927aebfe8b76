SELECT source_iata, destination_iata, class, count(*) AS record_count,
       exp(regr_intercept(ln(total_fare_bdt), days_before_departure)) AS same_day_fare,
       exp(regr_slope(ln(total_fare_bdt), days_before_departure)) AS daily_factor
FROM fare_facts
WHERE total_fare_bdt > 0
GROUP BY ALL
HAVING count(*) >= 20 AND count(DISTINCT days_before_departure) >= 2
