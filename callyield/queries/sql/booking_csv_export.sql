-- The run at 2025-04-02T03:30:00Z falls on 1 April in New York, so it uses the day before that.
SELECT object_key, created_date, nullif(meeting_id, '') AS meeting_id,
       nullif(booking_id, '') AS booking_id, nullif(start_time, '') AS start_time,
       nullif(raw_body, '') AS raw_body, nullif(e.channel, '') AS channel, spend_date, spend
FROM (FROM all_events WHERE origin = 'file') e
LEFT JOIN (FROM spend_snapshots WHERE snapshot_date = DATE '2025-03-31') s
    ON s.channel IS NOT DISTINCT FROM e.channel AND spend_date IS NOT DISTINCT FROM created_date
