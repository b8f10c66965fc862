-- For each member separation, the subscriber's latest termination in the group effective strictly before it.
WITH cur AS (
    SELECT DISTINCT row_id, subscriber_id, group_key, eff_ts FROM enrollment_events
    WHERE upper(trim(event_level)) = 'M' AND upper(trim(event_type)) = 'SE' AND upper(trim(category)) <> 'X'),
cand AS (
    SELECT * FROM enrollment_events
    WHERE upper(trim(event_level)) = 'S' AND upper(trim(event_type)) = 'TM' AND upper(trim(category)) <> 'X'),
best AS (
    SELECT c.row_id, t.row_id AS prior_row_id, t.eff_ts AS prior_eff_ts,
           row_number() OVER (PARTITION BY c.row_id ORDER BY t.entered_ts DESC, t.row_id DESC) AS rn
    FROM cur c JOIN cand t ON t.subscriber_id = c.subscriber_id AND t.group_key = c.group_key AND t.eff_ts < c.eff_ts)
SELECT cur.row_id, best.prior_row_id, best.prior_eff_ts FROM cur LEFT JOIN best ON best.row_id = cur.row_id AND best.rn = 1
