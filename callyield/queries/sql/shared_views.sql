-- Webhook bodies and event files. doc is the text if that is one JSON object. Times are UTC.
documents AS NOT MATERIALIZED (
    SELECT *, CASE WHEN json_type(try_cast(text AS JSON)) = 'OBJECT' THEN text END AS doc
    FROM (
        SELECT 'webhook' AS origin, delivery_id,
               make_timestamp(epoch_us(received_at)) AS received_at, body AS text
        FROM webhook_deliveries
        UNION ALL BY NAME
        SELECT 'file' AS origin, object_key,
               make_timestamp(epoch_us(last_modified)) AS received_at, object_text AS text
        FROM event_objects
        WHERE starts_with(object_key, 'events/') AND ends_with(object_key, '.json')
    )
),
-- Every value in the event files with its dotted path, objects included.
document_values AS (
    WITH RECURSIVE walk AS (
        SELECT object_key, received_at, NULL::VARCHAR AS path, doc::JSON AS value,
               []::BIGINT[] AS place
        FROM documents
        WHERE origin = 'file' AND doc IS NOT NULL
        UNION ALL
        SELECT object_key, received_at, concat_ws('.', path, member.key),
               coalesce(member.value, 'null'::JSON),
               list_append(place, list_position(json_keys(value), member.key))
        FROM (
            SELECT *, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS member
            FROM walk
            WHERE json_type(value) = 'OBJECT'
        )
    )
    SELECT *, json_type(value) AS value_type FROM walk
),
-- The decoded fields of the well-formed export records.
export_fields AS NOT MATERIALIZED (
    SELECT record_no, [
        nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        FOR f IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
    ] AS field
    FROM export_records
    WHERE regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){14}')
),
-- The entries of each export record's host list once apostrophes have become double quotes.
export_entries AS NOT MATERIALIZED (
    SELECT *, json_extract(try_cast(replace(field[10], '''', '"') AS JSON), '$[*]') AS entries
    FROM export_fields
),
-- The events of all four sources under the same column names.
raw_events AS NOT MATERIALIZED (
    SELECT 'log' AS origin, delivery_id, make_timestamp(epoch_us(received_at)) AS received_at,
           event_kind, created_at, created_by, raw_body,
           payload.uri AS meeting_id, payload.email AS email, payload.timezone AS zone,
           payload.old_invitee AS old_invitee,
           payload.tracking.utm_source AS utm_source,
           payload.tracking.utm_campaign AS utm_campaign,
           payload.scheduled_event.uri AS booking_id,
           payload.scheduled_event.event_type AS event_type,
           payload.scheduled_event.start_time AS start_time,
           payload.scheduled_event.end_time AS end_time,
           payload.scheduled_event.event_memberships AS members,
           [m.user_name FOR m IN members IF m.user_name IS NOT NULL] AS names,
           list_distinct([m.user_uri FOR m IN members]) AS accounts
    FROM invitee_events
    UNION ALL BY NAME
    SELECT origin, delivery_id, object_key, received_at, doc,
           doc ->> '$.created_at' AS created_at, doc ->> '$.created_by' AS created_by,
           doc ->> '$.raw_body' AS raw_body, doc ->> '$.payload.uri' AS meeting_id,
           doc ->> '$.payload.scheduled_event.uri' AS booking_id,
           doc ->> '$.payload.scheduled_event.event_type' AS event_type,
           doc ->> '$.payload.scheduled_event.start_time' AS start_time,
           [n FOR n IN (doc ->> '$.payload.scheduled_event.event_memberships[*].user_name')
              IF n IS NOT NULL] AS names
    FROM documents
    UNION ALL BY NAME
    SELECT 'export' AS origin, record_no, field[3] AS created_at, field[4] AS created_by,
           field[5] AS meeting_id, field[7] AS booking_id, field[9] AS start_time,
           field[11] AS raw_body, field[12] AS export_channel,
           try_cast(field[14] AS DECIMAL(18, 2)) AS export_spend,
           CASE WHEN list_bool_and([json_type(e) IS NOT DISTINCT FROM 'OBJECT' FOR e IN entries])
                THEN [json_extract_string(e, '$.user_name') FOR e IN entries
                      IF json_type(e, '$.user_name') = 'VARCHAR']
           END AS names
    FROM export_entries
),
-- The same, with their times read and their channel.
all_events AS NOT MATERIALIZED (
    SELECT e.*, coalesce(export_channel, m.channel) AS channel,
           coalesce(m.channel, 'unmapped') AS channel_label,
           times[1] AS created_ts, times[2] AS start_ts, times[3] AS end_ts,
           times[1]::DATE AS created_date, times[2]::DATE AS booking_date,
           date_trunc('week', times[2])::DATE AS week,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz'), '') AS booker
    FROM (
        SELECT *, [
            CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?'
                                           || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                 THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END
            FOR t IN [created_at, start_time, end_time]
        ] AS times
        FROM raw_events
    ) e
    LEFT JOIN channel_map m ON m.type_uri = e.event_type
),
logged AS (SELECT * FROM all_events WHERE origin = 'log'),
latest_spend AS (
    SELECT * FROM spend_snapshots
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM spend_snapshots)
),
-- One row per event and matching spend row. Export records bring their own spend.
facts AS NOT MATERIALIZED (
    SELECT e.*, s.snapshot_date, s.spend_date, coalesce(export_spend, s.spend) AS spend
    FROM all_events e
    LEFT JOIN latest_spend s
        ON origin <> 'export'
       AND s.channel IS NOT DISTINCT FROM e.channel
       AND s.spend_date IS NOT DISTINCT FROM e.created_date
),
creations AS (
    SELECT *, EXISTS (
        FROM logged c WHERE c.event_kind = 'invitee.canceled' AND c.meeting_id = e.meeting_id
    ) AS canceled
    FROM logged e
    WHERE event_kind = 'invitee.created'
),
-- Each booking and each meeting as its first creation describes it.
first_bookings AS (
    SELECT * FROM creations WHERE booking_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY received_at, delivery_id) = 1
),
first_meetings AS (
    SELECT * FROM creations WHERE meeting_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meeting_id ORDER BY received_at, delivery_id) = 1
),
daily_new AS (
    SELECT channel, created_date, count(DISTINCT booking_id) AS bookings
    FROM creations
    WHERE channel IS NOT NULL AND created_date IS NOT NULL AND booking_id IS NOT NULL
    GROUP BY ALL
),
paid_days AS (
    SELECT channel, spend_date, snapshot_date, sum(spend) AS spend
    FROM latest_spend
    WHERE spend_date IS NOT NULL AND spend IS NOT NULL
    GROUP BY ALL
),
host_weeks AS (
    SELECT user_name, week, count(DISTINCT meeting_id) AS meetings
    FROM (SELECT unnest(names) AS user_name, week, meeting_id FROM logged WHERE week IS NOT NULL)
    GROUP BY ALL
),
-- The calls that still stand, once for each host account.
host_calls AS (
    SELECT unnest(accounts) AS user_uri, booking_id, booking_date, start_ts, end_ts
    FROM (
        SELECT * FROM creations
        WHERE meeting_id IS NOT NULL AND booking_id IS NOT NULL AND NOT canceled
        QUALIFY row_number() OVER (
            PARTITION BY booking_id ORDER BY received_at DESC, delivery_id DESC
        ) = 1
    )
    WHERE start_ts < end_ts
),
-- The main figures of all reports, for each source of facts.
report_figures AS NOT MATERIALIZED (
    SELECT origin, report, label, amount::DECIMAL(28, 2) AS amount
    FROM (
        SELECT origin, 'daily' AS report, booking_date || '|' || channel AS label,
               count(DISTINCT booking_id) AS amount
        FROM facts GROUP BY ALL
        UNION ALL
        SELECT origin, 'channel_bookings', channel, count(DISTINCT booking_id)
        FROM facts GROUP BY ALL
        UNION ALL
        SELECT origin, 'channel_spend', channel, coalesce(sum(spend), 0) FROM facts GROUP BY ALL
        UNION ALL
        SELECT origin, 'slots', strftime(start_ts, '%A|%H'), count(DISTINCT booking_id)
        FROM facts GROUP BY ALL
        UNION ALL
        SELECT origin, 'weekdays', dayname(start_ts), count(*) FROM facts GROUP BY ALL
        UNION ALL
        SELECT origin, 'host_weeks', user_name || '|' || week, count(DISTINCT meeting_id)
        FROM (SELECT *, unnest(names) AS user_name FROM facts) GROUP BY ALL
        UNION ALL
        SELECT origin, 'host_rows', user_name, count(*)
        FROM (SELECT *, unnest(names) AS user_name FROM facts) GROUP BY ALL
    )
    WHERE label IS NOT NULL
)
