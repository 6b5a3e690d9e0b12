WITH calls AS (SELECT * FROM first_bookings WHERE created_ts <= start_ts)
SELECT channel_label AS channel, activity_date,
       count(*) FILTER (created_date = activity_date) AS made,
       count(*) FILTER (booking_date = activity_date) AS due,
       count(*) FILTER (created_date <= activity_date AND activity_date < booking_date)
           AS open_bookings
FROM (
    SELECT DISTINCT channel_label, unnest([created_date, booking_date]) AS activity_date FROM calls
)
JOIN calls USING (channel_label)
GROUP BY ALL
