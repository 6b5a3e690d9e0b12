WITH RECURSIVE meetings AS (
    SELECT meeting_id, old_invitee, channel FROM logged WHERE meeting_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meeting_id ORDER BY received_at, delivery_id) = 1
),
chains AS (
    SELECT meeting_id, meeting_id AS root_meeting_id, 0 AS depth, channel AS root_channel
    FROM meetings m
    WHERE NOT EXISTS (FROM meetings earlier WHERE earlier.meeting_id = m.old_invitee)
    UNION ALL
    SELECT m.meeting_id, root_meeting_id, depth + 1, root_channel
    FROM meetings m JOIN chains ON m.old_invitee = chains.meeting_id
)
SELECT meeting_id, root_meeting_id, depth, root_channel
FROM meetings LEFT JOIN chains USING (meeting_id)
