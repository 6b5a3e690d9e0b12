WITH weekly AS (
    SELECT week, channel, count(DISTINCT booking_id) AS bookings
    FROM logged
    WHERE week IS NOT NULL AND channel IS NOT NULL
    GROUP BY ALL
)
SELECT w.*,
       (row_number() OVER (PARTITION BY w.week ORDER BY w.bookings DESC, w.channel))::INT AS place,
       w.bookings / nullif(sum(w.bookings) OVER (PARTITION BY w.week), 0) AS share,
       w.bookings - coalesce(earlier.bookings, 0) AS bookings_change
FROM weekly w
LEFT JOIN weekly earlier ON earlier.channel = w.channel AND earlier.week = w.week - 7
