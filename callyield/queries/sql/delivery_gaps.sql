SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 6e7 AS minutes
FROM logged
QUALIFY minutes > 60
