SELECT received_at::DATE AS ingest_date, count(*) AS n_objects, count(DISTINCT text) AS n_texts,
       sum(strlen(text))::BIGINT AS n_bytes, min(object_key) AS first_key,
       max(object_key) AS last_key
FROM documents
WHERE origin = 'file'
GROUP BY ALL
