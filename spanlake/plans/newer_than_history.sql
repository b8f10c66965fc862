-- Whether each member event was entered after the member's last DMODM087 letter for the event's group.
WITH e AS (SELECT DISTINCT row_id, member_id, group_key, entered_ts FROM enrollment_events
           WHERE upper(trim(event_level)) = 'M')
SELECT e.row_id, e.member_id,
       coalesce((SELECT max(h.created_ts) FROM letter_history h JOIN employer_groups g ON g.group_key = e.group_key
                 WHERE h.member_id = e.member_id AND trim(h.group_id) = trim(g.group_id)
                   AND upper(trim(h.letter_id)) = 'DMODM087'), TIMESTAMP '1900-01-01 00:00:00') AS last_letter,
       e.entered_ts > coalesce((SELECT max(h.created_ts) FROM letter_history h JOIN employer_groups g ON g.group_key = e.group_key
                 WHERE h.member_id = e.member_id AND trim(h.group_id) = trim(g.group_id)
                   AND upper(trim(h.letter_id)) = 'DMODM087'), TIMESTAMP '1900-01-01 00:00:00') AS newer
FROM e
