SELECT dayname(start_ts) AS day_of_week, hour(start_ts)::INT AS hour,
       isodow(start_ts)::INT AS day_no, count(DISTINCT booking_id) AS bookings
FROM logged
WHERE start_ts IS NOT NULL
GROUP BY ALL
