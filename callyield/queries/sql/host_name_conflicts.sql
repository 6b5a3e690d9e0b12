SELECT user_uri, user_name,
       count(*) OVER (PARTITION BY user_name) AS accounts_of_name,
       count(*) OVER (PARTITION BY user_uri) AS names_of_account,
       count(DISTINCT meeting_id) AS meetings,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT meeting_id, received_at, unnest(members, recursive := true) FROM logged)
WHERE user_uri IS NOT NULL AND user_name IS NOT NULL
GROUP BY user_uri, user_name
QUALIFY accounts_of_name > 1 OR names_of_account > 1
