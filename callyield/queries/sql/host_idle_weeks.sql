SELECT user_name, min(week) AS first_week, max(week) AS last_week,
       (last_week - first_week) // 7 + 1 - count(*) AS idle_weeks,
       coalesce(max(gap) // 7 - 1, 0) AS longest_idle,
       sum(meetings) / ((last_week - first_week) // 7 + 1) AS avg_per_calendar_week
FROM (SELECT *, week - lag(week) OVER (PARTITION BY user_name ORDER BY week) AS gap FROM host_weeks)
GROUP BY user_name
