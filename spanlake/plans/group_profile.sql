-- Each group's GRSZ, CTST and ORCN values current at 2024-06-15 (greatest effective date, then value).
WITH a AS (SELECT group_key, upper(trim(element)) AS el, upper(trim(value)) AS v, eff_ts FROM group_attributes
           WHERE eff_ts <= TIMESTAMP '2024-06-15 00:00:00' AND TIMESTAMP '2024-06-15 00:00:00' < term_ts),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_key, el ORDER BY eff_ts DESC, v DESC) AS rn FROM a) WHERE rn = 1)
SELECT g.group_key, g.group_id, upper(trim(g.status)) AS status,
       (SELECT v FROM b WHERE b.group_key = g.group_key AND el = 'GRSZ') AS grsz,
       (SELECT v FROM b WHERE b.group_key = g.group_key AND el = 'CTST') AS ctst,
       (SELECT v FROM b WHERE b.group_key = g.group_key AND el = 'ORCN') AS orcn
FROM employer_groups g
