WITH signs AS (
    SELECT meeting_id, event_kind AS sign, received_at FROM logged
    WHERE event_kind IN ('invitee.created', 'invitee.canceled')
    UNION ALL
    SELECT old_invitee, 'replaced', received_at FROM logged
    WHERE event_kind IN ('invitee.created', 'invitee.canceled')
)
SELECT ingest_date, count(*) AS meetings, count(*) FILTER (NOT created) AS lost_creations,
       count(*) FILTER (replaced AND NOT canceled) AS lost_cancellations,
       (lost_creations + lost_cancellations)
           / nullif(count(*) FILTER (canceled OR replaced) + count(*) FILTER (replaced), 0)
           AS loss_rate
FROM (
    SELECT min(received_at)::DATE AS ingest_date, 'invitee.created' IN list(sign) AS created,
           'invitee.canceled' IN list(sign) AS canceled, 'replaced' IN list(sign) AS replaced
    FROM signs
    WHERE meeting_id IS NOT NULL
    GROUP BY meeting_id
)
GROUP BY ingest_date
