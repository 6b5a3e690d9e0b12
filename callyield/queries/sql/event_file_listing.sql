SELECT object_key, regexp_replace(object_key, '[^/]*$', '') AS folder, strlen(text) AS n_bytes,
       received_at AS last_modified, count(*) OVER () AS total_files
FROM documents
WHERE origin = 'file'
