SELECT a.user_uri, a.booking_id, a.start_ts AS start_time, a.end_ts AS end_time,
       count(*) AS n_overlaps
FROM host_calls a
JOIN host_calls b
    ON a.user_uri = b.user_uri AND a.booking_id <> b.booking_id
   AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
GROUP BY ALL
