SELECT user_name, week, week || '/' || (week + 6) AS week_label, meetings FROM host_weeks
