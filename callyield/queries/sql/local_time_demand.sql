WITH zoned AS MATERIALIZED (
    SELECT meeting_id, zone, start_ts
    FROM logged
    WHERE start_ts IS NOT NULL AND zone LIKE '%/%' AND zone NOT LIKE 'SystemV/%'
      AND zone IN (SELECT name FROM pg_timezone_names())
)
SELECT dayname(clock) AS day_of_week, hour(clock)::INT AS hour,
       count(DISTINCT meeting_id) AS meetings, count(DISTINCT zone) AS zones
FROM (SELECT *, timezone(zone, timezone('UTC', start_ts)) AS clock FROM zoned)
GROUP BY ALL
