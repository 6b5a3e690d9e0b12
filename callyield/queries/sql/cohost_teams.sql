WITH RECURSIVE seats AS (SELECT delivery_id, meeting_id, unnest(accounts) AS user_uri FROM logged),
links AS (
    SELECT DISTINCT a.user_uri, b.user_uri AS other FROM seats a JOIN seats b USING (delivery_id)
),
reach AS (
    FROM links
    UNION
    SELECT reach.user_uri, links.other FROM reach JOIN links ON links.user_uri = reach.other
),
teams AS (SELECT user_uri, min(other) AS team_id FROM reach GROUP BY ALL)
SELECT user_uri, team_id, team_size, team_meetings
FROM teams
JOIN (
    SELECT team_id, count(DISTINCT user_uri) AS team_size,
           count(DISTINCT meeting_id) AS team_meetings
    FROM teams JOIN seats USING (user_uri)
    GROUP BY ALL
) USING (team_id)
