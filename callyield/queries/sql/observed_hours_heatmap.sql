WITH starts AS (
    SELECT isodow(start_ts) AS day_no, hour(start_ts) AS hour, booking_id
    FROM all_events
    WHERE origin = 'export' AND start_ts IS NOT NULL
)
SELECT dayname(DATE '2023-12-31' + day_no::INT) AS day_of_week, hour::INT AS hour,
       day_no::INT AS day_no, (dense_rank() OVER (ORDER BY hour))::INT AS column_no,
       count(DISTINCT booking_id) AS bookings
FROM (SELECT unnest(range(1, 8)) AS day_no, hour FROM (SELECT DISTINCT hour FROM starts))
LEFT JOIN starts USING (day_no, hour)
GROUP BY day_no, hour
