SELECT delivery_id, booking_id, channel, created_date, booking_date,
       count(snapshot_date) AS spend_rows, sum(spend)::DECIMAL(28, 2) AS spend
FROM facts
WHERE origin = 'log'
GROUP BY ALL
