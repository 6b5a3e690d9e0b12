SELECT user_name, count(*) AS active_weeks, sum(meetings)::BIGINT AS total_meetings,
       max(meetings) AS max_meetings, min(meetings) AS min_meetings,
       avg(meetings) AS avg_meetings_per_week
FROM host_weeks
GROUP BY ALL
