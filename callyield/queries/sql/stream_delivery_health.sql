SELECT date_trunc('hour', received_at) AS window_start, count(*) AS deliveries,
       count(*) FILTER (text IS NULL) AS n_missing,
       count(*) FILTER (NOT json_valid(text)) AS n_invalid,
       count(doc ->> '$.payload.uri') AS n_events,
       deliveries - n_missing - n_invalid - n_events AS n_other,
       coalesce(sum(strlen(text)), 0)::BIGINT AS n_bytes
FROM documents
WHERE origin = 'webhook'
GROUP BY 1
