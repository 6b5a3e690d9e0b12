SELECT count(DISTINCT (channel, booking_id)) FILTER (booking_id IS NOT NULL) AS total_bookings,
       coalesce(sum(spend), 0)::DECIMAL(28, 2) AS total_spend,
       total_spend::DOUBLE / nullif(total_bookings, 0) AS average_cpb
FROM facts
WHERE origin = 'log' AND channel IS NOT NULL
