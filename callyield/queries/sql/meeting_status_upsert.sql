SELECT meeting_id, if(event_kind = 'invitee.canceled', 'canceled', 'active') AS status, delivery_id,
       booking_id, start_ts AS start_time, channel,
       min(received_at) OVER (PARTITION BY meeting_id) AS first_received_at
FROM logged
WHERE meeting_id IS NOT NULL AND event_kind IN ('invitee.created', 'invitee.canceled')
QUALIFY row_number() OVER (
    PARTITION BY meeting_id
    ORDER BY event_kind = 'invitee.canceled' DESC, received_at DESC, delivery_id DESC
) = 1
