SELECT delivery_id,
       if(booker IS NULL, e.received_at, max(e.received_at) OVER (PARTITION BY booker))
           < TIMESTAMP '2025-01-01' AS erased,
       meeting_id,
       if(erased, NULL, e.email) AS email,
       if(erased, NULL, len(payload.form_entries))::INT AS n_form_entries,
       if(erased, NULL, e.raw_body) AS raw_body
FROM logged e
JOIN invitee_events USING (delivery_id)
