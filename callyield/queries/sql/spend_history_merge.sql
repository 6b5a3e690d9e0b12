SELECT channel, spend_date,
       last(amount ORDER BY snapshot_date) AS spend, max(snapshot_date) AS last_snapshot,
       first(amount ORDER BY snapshot_date) AS first_spend, min(snapshot_date) AS first_snapshot
FROM (
    SELECT channel, spend_date, snapshot_date, sum(spend)::DECIMAL(28, 2) AS amount
    FROM spend_snapshots
    WHERE channel IS NOT NULL AND spend_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
