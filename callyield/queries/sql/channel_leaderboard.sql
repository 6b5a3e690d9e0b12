SELECT channel,
       (row_number() OVER (ORDER BY count(DISTINCT booking_id) DESC, channel))::INT AS place,
       count(DISTINCT booking_id) AS total_bookings,
       coalesce(sum(spend), 0)::DECIMAL(28, 2) AS total_spend,
       total_spend::DOUBLE / nullif(total_bookings, 0) AS cpb
FROM facts
WHERE origin = 'log' AND channel IS NOT NULL
GROUP BY channel
