SELECT booking_id, count(DISTINCT meeting_id) AS seats,
       count(DISTINCT meeting_id) FILTER (event_kind = 'invitee.canceled') AS canceled_seats,
       seats - canceled_seats AS active_seats, max(received_at) AS last_received_at
FROM logged
WHERE event_kind IN ('invitee.created', 'invitee.canceled')
  AND booking_id IS NOT NULL AND meeting_id IS NOT NULL
GROUP BY booking_id
