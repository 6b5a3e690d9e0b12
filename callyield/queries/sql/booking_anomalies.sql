WITH series AS (
    SELECT channel, created_date, coalesce(bookings, 0) AS bookings
    FROM (
        SELECT channel,
               unnest(generate_series(min(created_date), max(created_date), INTERVAL 1 DAY))::DATE
                   AS created_date
        FROM daily_new
        GROUP BY channel
    )
    LEFT JOIN daily_new USING (channel, created_date)
)
SELECT *, if(bookings > expected, 'spike', 'drop') AS direction
FROM (
    SELECT s.channel, s.created_date, s.bookings, median(earlier.bookings) AS expected
    FROM (SELECT *, created_date - unnest([7, 14, 21, 28]) AS earlier_date FROM series) s
    JOIN series earlier ON earlier.channel = s.channel AND earlier.created_date = earlier_date
    GROUP BY ALL
    HAVING count(*) = 4
)
WHERE bookings > 2 * expected + 5 OR expected > 2 * bookings + 5
