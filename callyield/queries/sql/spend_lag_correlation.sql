SELECT c.channel, lag_days, count(spend) AS n_days,
       CASE WHEN count(DISTINCT spend) > 1 AND count(DISTINCT coalesce(bookings, 0)) > 1
            THEN corr(spend, coalesce(bookings, 0)) END AS correlation
FROM (SELECT DISTINCT channel, unnest(range(8))::INT AS lag_days FROM channel_map) c
LEFT JOIN paid_days s ON s.channel = c.channel AND spend_date + lag_days <= snapshot_date
LEFT JOIN daily_new n ON n.channel = c.channel AND created_date = spend_date + lag_days
GROUP BY ALL
