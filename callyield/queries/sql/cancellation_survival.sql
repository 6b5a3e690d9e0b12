WITH followed AS (
    SELECT coalesce(channel_label, any_channel, 'unmapped') AS channel, canceled_at,
           least(canceled_at, start_ts, log_end) AS until,
           epoch_us(until) - epoch_us(coalesce(created_ts, received_at)) AS age
    FROM first_meetings
    FULL JOIN (
        SELECT meeting_id, min(coalesce(created_ts, received_at)) AS canceled_at,
               min(channel) AS any_channel
        FROM logged WHERE event_kind = 'invitee.canceled' AND meeting_id IS NOT NULL GROUP BY ALL
    ) USING (meeting_id), (SELECT max(received_at) AS log_end FROM logged)
)
SELECT channel, day, at_risk, canceled,
       product(1 - canceled / greatest(at_risk, 1)) OVER (PARTITION BY channel ORDER BY day)
           AS still_booked,
       (sum(ageless) OVER (PARTITION BY channel))::BIGINT AS left_out
FROM (
    SELECT channel, (greatest(age, 0) // 86400000000)::INT AS day,
           (sum(count(*) FILTER (age >= 0)) OVER (PARTITION BY channel ORDER BY day DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (age >= 0 AND canceled_at = until) AS canceled,
           count(*) FILTER (age IS NULL OR age < 0) AS ageless
    FROM followed
    GROUP BY channel, day
)
