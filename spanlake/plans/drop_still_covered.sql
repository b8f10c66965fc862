-- Member terminations whose member has no eligible M/D span, in any group, ending after the termination.
WITH c AS (SELECT DISTINCT member_id, eff_ts AS term_ts FROM enrollment_events
           WHERE upper(trim(event_level)) = 'M' AND upper(trim(event_type)) = 'TM' AND upper(trim(category)) <> 'X')
SELECT c.member_id, c.term_ts FROM c
WHERE NOT EXISTS (SELECT 1 FROM coverage_spans s WHERE s.member_id = c.member_id AND upper(trim(s.eligible)) = 'Y'
                  AND upper(trim(s.category)) IN ('M', 'D') AND s.term_ts > c.term_ts)
