SELECT path,
       CASE value_type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'list' ELSE 'number' END AS json_type,
       count(DISTINCT object_key) AS n_documents,
       n_documents / (SELECT count(doc) FROM documents WHERE origin = 'file') AS share,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM document_values
WHERE value_type <> 'OBJECT'
GROUP BY 1, 2
