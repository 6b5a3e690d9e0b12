SELECT record_no, generate_subscripts(names, 1)::INT AS place, unnest(names) AS user_name
FROM all_events
WHERE origin = 'export'
