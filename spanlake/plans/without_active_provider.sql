-- Members whose latest MP assignment is not a real provider active after 2017-01-10.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY term_ts DESC, row_id DESC) AS rn
           FROM provider_assignments WHERE upper(trim(pcp_type)) = 'MP') WHERE rn = 1)
SELECT m.member_id FROM members m
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.member_id = m.member_id AND l.term_ts > TIMESTAMP '2017-01-10 00:00:00'
                  AND l.provider_id IS NOT NULL AND upper(l.provider_id) NOT LIKE 'P8%' AND upper(l.provider_id) NOT LIKE 'P9%')
