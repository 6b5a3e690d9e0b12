SELECT run.snapshot_date, e.channel, count(DISTINCT booking_id) AS total_bookings,
       coalesce(sum(spend), 0)::DECIMAL(28, 2) AS total_spend,
       total_spend::DOUBLE / nullif(total_bookings, 0) AS cpb
FROM (SELECT DISTINCT snapshot_date FROM spend_snapshots) run
JOIN logged e
    ON timezone('America/New_York', timezone('UTC', received_at))::DATE <= run.snapshot_date
LEFT JOIN spend_snapshots s
    ON s.snapshot_date = run.snapshot_date
   AND s.channel = e.channel
   AND spend_date IS NOT DISTINCT FROM created_date
WHERE e.channel IS NOT NULL
GROUP BY 1, 2
