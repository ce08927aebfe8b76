WITH monthly AS (
    SELECT airline, date_trunc('month', departure_date)::DATE AS month_start,
           count(*) AS booking_count, sum(total_fare_bdt) AS fares
    FROM fare_facts
    GROUP BY ALL
),
shares AS (
    SELECT airline, month_start, booking_count,
           booking_count / sum(booking_count) OVER same_month AS booking_share,
           fares / nullif(sum(fares) OVER same_month, 0) AS revenue_share,
           (rank() OVER (same_month ORDER BY booking_count DESC))::INTEGER AS share_rank
    FROM monthly
    WINDOW same_month AS (PARTITION BY month_start)
)
SELECT shares.*,
       CASE WHEN shares.month_start - INTERVAL 1 MONTH IN (SELECT month_start FROM monthly)
            THEN coalesce(previous.booking_share, 0) END AS previous_share
FROM shares LEFT JOIN shares AS previous
    ON previous.airline = shares.airline AND previous.month_start = shares.month_start - INTERVAL 1 MONTH
