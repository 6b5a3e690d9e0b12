SELECT delivery_id, generate_subscripts(names, 1)::INT AS place, unnest(names) AS user_name,
       meeting_id, booking_id, start_ts AS meeting_date, week
FROM logged
