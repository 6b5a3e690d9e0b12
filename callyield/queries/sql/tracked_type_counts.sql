SELECT event_type, channel, count(*) AS n,
       (row_number() OVER (ORDER BY n DESC, event_type))::INT AS place
FROM logged
WHERE channel IS NOT NULL
GROUP BY event_type, channel
