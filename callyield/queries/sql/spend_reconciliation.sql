SELECT channel, activity_date, count(delivery_id) AS event_rows, count(snapshot_date) AS spend_rows,
       coalesce(sum(spend), 0)::DECIMAL(28, 2) AS feed_spend,
       (feed_spend * event_rows)::DECIMAL(28, 2) AS reported_spend,
       (reported_spend - feed_spend)::DECIMAL(28, 2) AS overcount,
       CASE WHEN event_rows = 0 THEN 'no_events' WHEN spend_rows = 0 THEN 'no_spend'
            WHEN spend_rows > 1 THEN 'repeated_key' WHEN count(spend) = 0 THEN 'null_amount'
            ELSE 'ok' END AS finding
FROM (
    SELECT channel, created_date AS activity_date, delivery_id FROM logged
    UNION ALL BY NAME
    SELECT channel, spend_date AS activity_date, snapshot_date, spend FROM latest_spend
)
WHERE channel IS NOT NULL AND activity_date IS NOT NULL
GROUP BY channel, activity_date
