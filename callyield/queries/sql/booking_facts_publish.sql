SELECT delivery_id, booking_id, meeting_id, created_by AS employee_id, channel AS source,
       created_date, start_ts AS booking_timestamp, booking_date, start_ts AS meeting_date, spend
FROM facts
WHERE origin = 'log'
