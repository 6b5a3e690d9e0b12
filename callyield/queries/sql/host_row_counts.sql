SELECT user_name, count(*) AS n, row_number() OVER (ORDER BY n DESC, user_name) AS place
FROM (SELECT unnest(names) AS user_name FROM logged)
GROUP BY user_name
