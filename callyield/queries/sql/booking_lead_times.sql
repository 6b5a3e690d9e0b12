SELECT channel_label AS channel, count(*) AS bookings, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
       count(*) FILTER (created_date = booking_date) AS same_day
FROM (SELECT *, (epoch_us(start_ts) - epoch_us(created_ts)) / 3.6e9 AS hours FROM first_bookings)
WHERE hours IS NOT NULL
GROUP BY ALL
