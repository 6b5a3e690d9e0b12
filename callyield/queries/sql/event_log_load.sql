SELECT object_key, doc IS NOT NULL AS readable, created_at, created_by, meeting_id, booking_id,
       event_type, start_time,
       CASE WHEN json_type(doc, '$.payload.scheduled_event.event_memberships') = 'ARRAY'
            THEN json_array_length(doc, '$.payload.scheduled_event.event_memberships')::INT
       END AS n_members,
       raw_body
FROM all_events
WHERE origin = 'file'
