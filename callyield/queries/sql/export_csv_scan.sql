SELECT record_no, booking_id, meeting_id, created_by AS employee_id, channel AS source,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d')
            THEN try_cast(created_at AS DATE) END AS created_date,
       start_ts AS booking_timestamp, booking_date, export_spend AS spend, raw_body
FROM all_events
WHERE origin = 'export'
