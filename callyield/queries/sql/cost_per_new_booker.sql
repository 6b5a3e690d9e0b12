SELECT channel, date_trunc('month', day)::DATE AS month, count(booker) AS new_bookers,
       sum(amount)::DECIMAL(28, 2) AS spend,
       spend::DOUBLE / nullif(new_bookers, 0) AS cost_per_new_booker
FROM (
    SELECT channel_label AS channel, coalesce(created_ts, received_at)::DATE AS day, booker
    FROM first_meetings
    WHERE booker IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY booker ORDER BY coalesce(created_ts, received_at), received_at, delivery_id
    ) = 1
    UNION ALL BY NAME
    SELECT channel, spend_date AS day, spend AS amount FROM latest_spend
)
WHERE channel IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2
