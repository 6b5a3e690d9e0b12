SELECT delivery_id, meeting_id, event_kind, received_at, count(*) OVER same_event AS copies,
       max(received_at) OVER same_event AS last_received_at
FROM logged
WINDOW same_event AS (PARTITION BY meeting_id, event_kind, if(meeting_id IS NULL, delivery_id, ''))
QUALIFY row_number() OVER (same_event ORDER BY received_at, delivery_id) = 1
