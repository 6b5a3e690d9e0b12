SELECT *, (sum(spend) OVER last_week)::DECIMAL(28, 2) AS spend_7d,
       (sum(bookings) OVER last_week)::BIGINT AS bookings_7d,
       spend_7d::DOUBLE / nullif(bookings_7d, 0) AS cpb_7d
FROM (
    SELECT channel, activity_date, coalesce(sum(spend), 0)::DECIMAL(28, 2) AS spend,
           count(booking_id) AS bookings
    FROM (
        SELECT channel, created_date AS activity_date, booking_id FROM first_bookings
        UNION ALL BY NAME
        SELECT channel, spend_date AS activity_date, spend FROM latest_spend
    )
    WHERE channel IS NOT NULL AND activity_date IS NOT NULL
    GROUP BY ALL
)
WINDOW last_week AS (PARTITION BY channel ORDER BY activity_date RANGE INTERVAL 6 DAYS PRECEDING)
