SELECT channel, coalesce(sum(spend), 0)::DECIMAL(28, 2) AS total_spend,
       count(DISTINCT booking_id) AS total_bookings,
       total_spend::DOUBLE / nullif(total_bookings, 0) AS cpb
FROM (
    SELECT channel, booking_id FROM logged
    UNION ALL BY NAME
    SELECT channel, spend FROM latest_spend
)
WHERE channel IS NOT NULL
GROUP BY channel
