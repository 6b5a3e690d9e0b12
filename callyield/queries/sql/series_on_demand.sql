SELECT series_kind, name, period_start,
       (row_number() OVER (PARTITION BY series_kind ORDER BY period_start))::INT AS place, n
FROM (
    SELECT 'channel' AS series_kind, channel AS name, booking_date AS period_start,
           count(DISTINCT booking_id) AS n
    FROM logged
    WHERE channel = 'video_ads' AND booking_date IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'host', user_name, week, meetings FROM host_weeks WHERE user_name = 'Intake Desk'
)
