SELECT delivery_id, make_timestamp(epoch_us(received_at)) AS received_at, event_kind, created_at,
       created_by,
       payload.uri AS "payload.uri",
       payload.email AS "payload.email",
       payload.timezone AS "payload.timezone",
       payload.old_invitee AS "payload.old_invitee",
       payload.tracking.utm_source AS "payload.tracking.utm_source",
       payload.tracking.utm_campaign AS "payload.tracking.utm_campaign",
       payload.form_entries AS "payload.form_entries",
       payload.scheduled_event.uri AS "payload.scheduled_event.uri",
       payload.scheduled_event.event_type AS "payload.scheduled_event.event_type",
       payload.scheduled_event.start_time AS "payload.scheduled_event.start_time",
       payload.scheduled_event.end_time AS "payload.scheduled_event.end_time",
       payload.scheduled_event.event_memberships AS "payload.scheduled_event.event_memberships",
       raw_body
FROM invitee_events
