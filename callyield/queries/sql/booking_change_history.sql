WITH sightings AS (
    SELECT *, coalesce(created_ts, received_at) AS seen_at,
           row_number() OVER in_order AS place,
           (start_ts, event_type) IS DISTINCT FROM lag((start_ts, event_type)) OVER in_order AS opens
    FROM logged
    WHERE booking_id IS NOT NULL AND event_type IS NOT NULL AND start_ts IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY booking_id ORDER BY coalesce(created_ts, received_at), received_at, delivery_id
    )
)
SELECT booking_id, version, start_ts AS start_time, event_type, channel, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY booking_id ORDER BY version) AS valid_to,
       count(*) AS n_rows
FROM (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY booking_id ORDER BY place))::INT AS version
    FROM sightings
)
GROUP BY booking_id, version, start_ts, event_type, channel
