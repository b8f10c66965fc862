-- Live groups by renewal month with the members eligible on 2024-06-15.
WITH a AS (SELECT group_key, eff_ts, upper(trim(value)) AS v FROM group_attributes
           WHERE upper(trim(element)) = 'RNWL' AND eff_ts <= TIMESTAMP '2024-06-15' AND term_ts > TIMESTAMP '2024-06-15'),
d AS (SELECT group_key, CASE WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}') THEN try_strptime(v, '%Y-%m-%d')
                             WHEN regexp_full_match(v, '\d{8}') THEN try_strptime(v, '%Y%m%d')
                             WHEN regexp_full_match(v, '\d{2}/\d{2}/\d{4}') THEN try_strptime(v, '%m/%d/%Y') END AS day
      FROM a WHERE eff_ts = (SELECT max(eff_ts) FROM a b WHERE b.group_key = a.group_key))
SELECT CAST(date_trunc('month', (SELECT max(day) FROM d WHERE d.group_key = g.group_key)) AS DATE) AS renewal_month,
       group_key, group_id, group_name,
       (SELECT count(DISTINCT member_id) FROM coverage_spans s WHERE s.group_key = g.group_key AND upper(trim(eligible)) = 'Y'
          AND TIMESTAMP '2024-06-15' BETWEEN eff_ts AND term_ts) AS members
FROM employer_groups g WHERE upper(trim(status)) <> 'TM' AND group_term_ts > TIMESTAMP '2024-06-15'
