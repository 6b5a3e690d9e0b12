SELECT DISTINCT meeting_id, b.created_ts AS booked_at, c.created_ts AS canceled_at,
       ((epoch_us(c.created_ts) - epoch_us(b.created_ts)) // 60000000)::INT AS minutes_held
FROM logged b
JOIN logged c USING (meeting_id)
WHERE b.event_kind = 'invitee.created' AND c.event_kind = 'invitee.canceled'
  AND c.created_ts BETWEEN b.created_ts AND b.created_ts + INTERVAL 24 HOURS
