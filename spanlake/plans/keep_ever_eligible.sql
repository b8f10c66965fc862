-- Member terminations whose member has ever had an eligible span of any category.
WITH c AS (SELECT DISTINCT member_id, eff_ts AS term_ts FROM enrollment_events
           WHERE upper(trim(event_level)) = 'M' AND upper(trim(event_type)) = 'TM' AND upper(trim(category)) <> 'X')
SELECT c.member_id, c.term_ts FROM c
WHERE EXISTS (SELECT 1 FROM coverage_spans s WHERE s.member_id = c.member_id AND upper(trim(s.eligible)) = 'Y')
