SELECT event_type, count(*) AS n_rows, count(DISTINCT booking_id) AS bookings,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       (
           SELECT min(m.channel) FROM channel_map m
           WHERE list_unique([
               translate(rtrim(uri, ' /'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz')
               FOR uri IN [type_uri, event_type]
           ]) = 1
       ) AS likely_channel
FROM logged
WHERE event_type IS NOT NULL AND channel IS NULL
GROUP BY event_type
