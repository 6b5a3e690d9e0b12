-- 2023-12-31 is a Sunday.
SELECT dayname(DATE '2023-12-31' + d::INT) AS day_of_week, n,
       (1000 * n // total + (2 * (1000 * n % total) >= total)::INT) / 10 AS pct,
       (row_number() OVER (ORDER BY n DESC, d))::INT AS place
FROM (
    SELECT d, count(start_ts) AS n, nullif(sum(n) OVER (), 0) AS total
    FROM range(1, 8) days(d)
    LEFT JOIN logged ON isodow(start_ts) = d
    GROUP BY d
)
