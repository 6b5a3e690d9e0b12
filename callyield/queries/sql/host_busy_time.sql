-- A call adds to the busy time what it reaches beyond all calls that start before it.
SELECT user_uri, booking_date, count(*) AS bookings,
       sum(epoch_us(end_ts) - epoch_us(start_ts)) / 6e7 AS booked_minutes,
       sum(greatest(0, epoch_us(end_ts) - epoch_us(greatest(start_ts, covered)))) / 6e7
           AS busy_minutes,
       max(running) AS peak_calls
FROM (
    SELECT *,
           max(end_ts) OVER (
               PARTITION BY user_uri, booking_date ORDER BY start_ts, booking_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS covered,
           (
               SELECT count(*) FROM host_calls b
               WHERE b.user_uri = a.user_uri AND b.booking_date = a.booking_date
                 AND b.start_ts <= a.start_ts AND a.start_ts < b.end_ts
           ) AS running
    FROM host_calls a
)
GROUP BY ALL
