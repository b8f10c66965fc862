-- Members newly on a network product at batch 2017-01-10 with no real active medical primary provider.
WITH med AS (SELECT *, upper(trim(eligible)) AS elig FROM coverage_spans WHERE upper(trim(category)) = 'M'),
cand AS (SELECT * FROM med WHERE elig = 'Y' AND eff_ts <= TIMESTAMP '2017-01-10 00:00:00' AND TIMESTAMP '2017-01-10 00:00:00' <= term_ts),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY created_ts DESC, term_ts DESC, row_id DESC) AS rn FROM cand) WHERE rn = 1),
prev AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY p.member_id ORDER BY p.created_ts DESC, p.term_ts DESC, p.row_id DESC) AS rn
         FROM med p WHERE p.term_ts <= (SELECT max(c.eff_ts) FROM cand c WHERE c.member_id = p.member_id)) WHERE rn = 1),
lab AS (SELECT cur.*,
        CASE WHEN upper(trim(product_id)) = 'NWKHMO11' THEN 'NWHMO'
             WHEN upper(trim(product_id)) = 'NWKPPO12' THEN 'NWPPO'
             WHEN upper(trim(product_id)) = 'HMOSTD01' AND starts_with(upper(trim(plan_id)), 'NW') THEN 'NWHMO_GRP'
             WHEN upper(trim(product_id)) = 'PPOSTD02' AND starts_with(upper(trim(plan_id)), 'NW') THEN 'NWPPO_GRP' END AS network
        FROM cur),
mp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY term_ts DESC, row_id DESC) AS rn
       FROM provider_assignments WHERE upper(trim(pcp_type)) = 'MP') WHERE rn = 1),
subs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY member_id) AS rn
         FROM members WHERE upper(trim(relation)) = 'M') WHERE rn = 1)
SELECT mem.subscriber_id, subs.last_name AS subscriber_last_name, subs.first_name AS subscriber_first_name,
       mem.member_id, mem.last_name AS member_last_name, mem.first_name AS member_first_name, mem.relation, lab.network
FROM lab JOIN members mem ON mem.member_id = lab.member_id
LEFT JOIN prev ON prev.member_id = lab.member_id
LEFT JOIN subs ON subs.subscriber_id = mem.subscriber_id
WHERE lab.network IS NOT NULL
  AND CAST(lab.created_ts AS DATE) = DATE '2016-12-11'
  AND upper(trim(lab.product_id)) || lab.elig <> coalesce(upper(trim(prev.product_id)) || prev.elig, '')
  AND NOT EXISTS (SELECT 1 FROM mp WHERE mp.member_id = lab.member_id AND mp.term_ts > TIMESTAMP '2017-01-10 00:00:00'
                  AND mp.provider_id IS NOT NULL AND upper(mp.provider_id) NOT LIKE 'P8%' AND upper(mp.provider_id) NOT LIKE 'P9%')
