SELECT airline, count(*) AS booking_count FROM fare_facts GROUP BY ALL
