SELECT channel_label AS channel, count(DISTINCT booker) AS bookers,
       count(*) FILTER (touch = 1) AS first_touch, count(*) FILTER (touch = touches) AS last_touch,
       sum(1 / touches) AS linear_credit
FROM (
    SELECT channel_label, booker, count(*) OVER (PARTITION BY booker) AS touches,
           row_number() OVER (PARTITION BY booker ORDER BY received_at, delivery_id) AS touch
    FROM first_meetings
    WHERE booker IS NOT NULL
)
GROUP BY ALL
