SELECT channel, campaign, count(*) AS bookings, sum(part) AS allocated_spend, avg(part) AS cpb
FROM (
    SELECT b.channel, coalesce(utm_campaign, '(none)') AS campaign,
           coalesce(spend, 0)::DOUBLE / count(*) OVER (PARTITION BY b.channel, created_date) AS part
    FROM first_bookings b
    LEFT JOIN paid_days s ON s.channel = b.channel AND spend_date = created_date
    WHERE b.channel IS NOT NULL AND created_date IS NOT NULL
)
GROUP BY ALL
