SELECT booking_date,
       count(DISTINCT (channel, booking_id)) FILTER (booking_id IS NOT NULL) AS bookings,
       (sum(bookings) OVER (ORDER BY booking_date))::BIGINT AS cumulative_bookings
FROM logged
WHERE booking_date IS NOT NULL AND channel IS NOT NULL
GROUP BY booking_date
