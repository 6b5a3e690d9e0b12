SELECT (row_number() OVER (ORDER BY date_trunc('second', received_at), delivery_id))::INT AS place,
       delivery_id, created_at, meeting_id, booking_id, event_type, start_time
FROM logged
QUALIFY place <= 5
