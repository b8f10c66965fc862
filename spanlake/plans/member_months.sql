-- Distinct members with eligible medical coverage on the first of each month 2015-01 to 2025-12, per group.
WITH months AS (SELECT CAST(m AS TIMESTAMP) AS m FROM generate_series(TIMESTAMP '2015-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) t(m))
SELECT s.group_key, CAST(months.m AS DATE) AS month, count(DISTINCT s.member_id) AS members
FROM coverage_spans s JOIN months ON s.eff_ts <= months.m AND months.m <= s.term_ts
WHERE upper(trim(s.category)) = 'M' AND upper(trim(s.eligible)) = 'Y'
GROUP BY 1, 2
