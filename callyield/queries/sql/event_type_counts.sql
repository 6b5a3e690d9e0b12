SELECT event_type, count(*) AS n, row_number() OVER (ORDER BY n DESC, event_type) AS place
FROM logged
WHERE event_type IS NOT NULL
GROUP BY event_type
