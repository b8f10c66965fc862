-- Groups not terminated, sized 1 or 2, in Oregon, with both attributes unexpired at 2024-06-15.
SELECT g.group_key, g.group_id FROM employer_groups g
WHERE upper(trim(g.status)) <> 'TM'
  AND EXISTS (SELECT 1 FROM group_attributes a WHERE a.group_key = g.group_key
              AND upper(trim(a.element)) = 'GRSZ' AND TRY_CAST(trim(a.value) AS INTEGER) IN (1, 2)
              AND a.term_ts > TIMESTAMP '2024-06-15 00:00:00' AND a.group_term_ts > TIMESTAMP '2024-06-15 00:00:00')
  AND EXISTS (SELECT 1 FROM group_attributes a WHERE a.group_key = g.group_key
              AND upper(trim(a.element)) = 'CTST' AND upper(trim(a.value)) = 'OR'
              AND a.term_ts > TIMESTAMP '2024-06-15 00:00:00' AND a.group_term_ts > TIMESTAMP '2024-06-15 00:00:00')
