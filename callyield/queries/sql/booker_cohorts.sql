WITH visits AS (
    SELECT booker, first(channel_label) OVER history AS channel,
           date_trunc('month', first(received_at) OVER history)::DATE AS cohort_month,
           date_diff('month', cohort_month, received_at::DATE)::INT AS months_later
    FROM first_meetings
    WHERE booker IS NOT NULL AND old_invitee IS NULL
    WINDOW history AS (PARTITION BY booker ORDER BY received_at, delivery_id)
)
SELECT channel, cohort_month, months_later, count(DISTINCT booker) AS bookers,
       count(DISTINCT booker) / any_value(size) AS retention
FROM visits
JOIN (SELECT channel, cohort_month, count(DISTINCT booker) AS size FROM visits GROUP BY ALL)
    USING (channel, cohort_month)
GROUP BY ALL
