SELECT channel, count(*) AS meetings, count(*) FILTER (NOT canceled) AS kept,
       count(*) FILTER (canceled AND replaced) AS rescheduled,
       count(*) FILTER (canceled AND NOT replaced) AS dropped,
       (rescheduled + dropped) / meetings AS cancel_rate,
       coalesce(any_value(paid), 0)::DECIMAL(28, 2) AS total_spend,
       total_spend::DOUBLE / nullif(kept, 0) AS cost_per_kept
FROM (
    SELECT *, EXISTS (FROM logged e WHERE e.old_invitee = m.meeting_id) AS replaced,
           (SELECT sum(spend) FROM latest_spend s WHERE s.channel = m.channel) AS paid
    FROM first_meetings m
    WHERE channel IS NOT NULL
)
GROUP BY channel
