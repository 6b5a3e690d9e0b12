SELECT created_date, count(*) AS n_events, sum(copies - 1)::BIGINT AS redeliveries,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 3600) AS over_hour,
       count(*) FILTER (delay > 86400) AS over_day, floor(max(delay))::BIGINT AS max_delay_seconds,
       max(received_at) AS complete_at
FROM (
    SELECT *, count(*) OVER same_event AS copies,
           (epoch_us(received_at) - epoch_us(created_ts))::DECIMAL(20, 0) * 0.000001 AS delay
    FROM logged
    WHERE meeting_id IS NOT NULL
    WINDOW same_event AS (PARTITION BY meeting_id, event_kind)
    QUALIFY row_number() OVER (same_event ORDER BY received_at, delivery_id) = 1
)
WHERE created_date IS NOT NULL
GROUP BY ALL
