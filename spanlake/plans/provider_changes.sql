-- Members whose medical primary provider holding 2017-01-10 differs from the one holding 2016-12-31.
WITH mp AS (SELECT * FROM provider_assignments WHERE upper(trim(pcp_type)) = 'MP'),
b AS (SELECT * FROM (SELECT member_id, provider_id, row_number() OVER (PARTITION BY member_id ORDER BY eff_ts DESC, row_id DESC) AS rn
      FROM mp WHERE eff_ts <= TIMESTAMP '2016-12-31 00:00:00' AND TIMESTAMP '2016-12-31 00:00:00' <= term_ts) WHERE rn = 1),
a AS (SELECT * FROM (SELECT member_id, provider_id, row_number() OVER (PARTITION BY member_id ORDER BY eff_ts DESC, row_id DESC) AS rn
      FROM mp WHERE eff_ts <= TIMESTAMP '2017-01-10 00:00:00' AND TIMESTAMP '2017-01-10 00:00:00' <= term_ts) WHERE rn = 1)
SELECT coalesce(b.member_id, a.member_id) AS member_id, b.provider_id AS provider_before, a.provider_id AS provider_after
FROM b FULL OUTER JOIN a ON a.member_id = b.member_id
WHERE upper(trim(b.provider_id)) IS DISTINCT FROM upper(trim(a.provider_id))
