SELECT 'events/' || strftime(received_at, '%Y%m%dT%H%M%SZ') || '_' || delivery_id || '.json'
           AS object_key,
       received_at::DATE AS ingest_date,
       CASE WHEN text IS NULL THEN 'missing' WHEN json_valid(text) THEN 'json' ELSE 'wrapped' END
           AS outcome,
       CASE outcome WHEN 'missing' THEN '{}' WHEN 'json' THEN text
            ELSE json_object('raw_body', text)::VARCHAR END AS document,
       CASE outcome WHEN 'wrapped' THEN text END AS raw_body
FROM documents
WHERE origin = 'webhook'
