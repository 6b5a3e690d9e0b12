WITH seats AS (
    SELECT *, count(*) OVER (PARTITION BY host) AS bookings
    FROM (
        SELECT DISTINCT booking_id, unnest(accounts) AS host
        FROM logged
        WHERE booking_id IS NOT NULL
    )
)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS shared_bookings,
       count(*) / (any_value(a.bookings + b.bookings) - count(*)) AS jaccard
FROM seats a
JOIN seats b ON a.booking_id = b.booking_id AND a.host < b.host
GROUP BY ALL
