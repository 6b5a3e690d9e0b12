SELECT delivery_id, received_at,
       concat_ws(',',
           CASE WHEN raw_body IS NOT NULL THEN 'not_json' END,
           CASE WHEN meeting_id IS NULL THEN 'no_meeting' END,
           CASE WHEN booking_id IS NULL THEN 'no_booking' END,
           CASE WHEN event_type IS NULL THEN 'no_event_type' END,
           CASE WHEN created_ts IS NULL THEN 'bad_created_at' END,
           CASE WHEN start_ts IS NULL THEN 'bad_start_time' END,
           CASE WHEN coalesce(len(names), 0) = 0 THEN 'no_host' END
       ) AS reasons
FROM logged
WHERE reasons <> ''
