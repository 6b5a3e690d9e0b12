SELECT ['month_channel', 'month', 'channel', 'total'][grouping(month, label) + 1] AS grain,
       coalesce(month, 'all') AS start_month, coalesce(label, 'all') AS channel,
       count(DISTINCT delivery_id) AS n_rows, count(DISTINCT booking_id) AS bookings,
       count(DISTINCT meeting_id) AS meetings, count(DISTINCT user_name) AS hosts
FROM (
    SELECT strftime(start_ts, '%Y-%m') AS month, channel_label AS label, delivery_id, booking_id,
           meeting_id, unnest(list_append(coalesce(names, []), NULL)) AS user_name
    FROM logged
    WHERE start_ts IS NOT NULL
)
GROUP BY CUBE (month, label)
