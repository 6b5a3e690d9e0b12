SELECT 'channel' AS filter_name, channel AS choice FROM logged WHERE channel IS NOT NULL
UNION
SELECT 'host', user_name FROM host_weeks
