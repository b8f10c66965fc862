-- Spans breaking a span rule, with the first broken rule.
SELECT row_id, reason FROM (
    SELECT s.row_id,
           CASE WHEN upper(trim(s.eligible)) IS NULL OR upper(trim(s.eligible)) NOT IN ('Y', 'N') THEN 'eligibility'
                WHEN upper(trim(s.category)) IS NULL OR upper(trim(s.category)) NOT IN ('M', 'D', 'V') THEN 'category'
                WHEN s.term_ts < s.eff_ts THEN 'reversed'
                WHEN NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = s.member_id) THEN 'orphan' END AS reason
    FROM coverage_spans s)
WHERE reason IS NOT NULL
