SELECT delivery_id, booking_id, meeting_id, channel, created_date, start_ts AS booking_timestamp,
       spend
FROM facts
WHERE origin = 'webhook'
