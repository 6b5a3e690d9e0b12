SELECT channel, week,
       (row_number() OVER (PARTITION BY channel, week ORDER BY meetings DESC, user_name))::INT
           AS place,
       user_name, meetings, meetings / total AS share
FROM (
    SELECT channel, week, user_name, count(DISTINCT meeting_id) AS meetings
    FROM (SELECT *, unnest(names) AS user_name FROM logged)
    GROUP BY ALL
)
JOIN (SELECT channel, week, count(DISTINCT meeting_id) AS total FROM logged GROUP BY ALL)
    USING (channel, week)
WHERE meetings > 0
QUALIFY place <= 3
