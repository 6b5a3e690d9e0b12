SELECT booking_date, channel AS source, count(DISTINCT booking_id) AS bookings
FROM logged
WHERE booking_date IS NOT NULL AND channel IS NOT NULL
GROUP BY ALL
