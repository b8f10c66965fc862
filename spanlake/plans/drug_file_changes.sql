-- Products and column values that differ between each quarter of the drug file and the one before it.
WITH raw AS (SELECT row_number() OVER () AS id, * FROM drug_file_rows),
long AS (SELECT id, col, val FROM raw UNPIVOT (val FOR col IN (* EXCLUDE id))
         WHERE val NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>')),
k AS (SELECT id, TRY_CAST(trim(max(val) FILTER (col = 'year')) AS INTEGER) AS y, TRY_CAST(trim(max(val) FILTER (col = 'quarter')) AS INTEGER) AS q,
             max(val) FILTER (col = 'ndc') AS code FROM long GROUP BY id),
r AS (SELECT id, y, q, CASE WHEN length(code) < 11 THEN lpad(code, 11, '0') ELSE code END AS ndc FROM k
      WHERE y IS NOT NULL AND q IS NOT NULL AND code IS NOT NULL),
p AS (SELECT y, q, lag((y, q)) OVER (ORDER BY y, q) AS before FROM (SELECT DISTINCT y, q FROM r)),
here AS (SELECT DISTINCT y, q, ndc FROM r),
v AS (SELECT y, q, ndc, col, list_sort(list(DISTINCT val)) AS vals FROM r JOIN long USING (id) WHERE col NOT IN ('year', 'quarter', 'ndc') GROUP BY ALL),
pairs AS (SELECT p.y, p.q, p.before, a.ndc FROM p JOIN here a ON (a.y, a.q) = (p.y, p.q) OR (a.y, a.q) = p.before WHERE p.before IS NOT NULL GROUP BY ALL),
s AS (SELECT pairs.*, EXISTS (SELECT 1 FROM here h WHERE h.ndc = pairs.ndc AND (h.y, h.q) = (pairs.y, pairs.q)) AS now,
             EXISTS (SELECT 1 FROM here h WHERE h.ndc = pairs.ndc AND (h.y, h.q) = pairs.before) AS was FROM pairs),
c AS (SELECT DISTINCT col FROM v)
SELECT y AS year, q AS quarter, ndc, 'ndc' AS column_name, CASE WHEN was THEN [ndc] ELSE [] END AS old_values,
       CASE WHEN now THEN [ndc] ELSE [] END AS new_values FROM s WHERE was <> now
UNION ALL
SELECT s.y, s.q, s.ndc, c.col, coalesce(o.vals, []), coalesce(n.vals, [])
FROM s CROSS JOIN c LEFT JOIN v o ON o.ndc = s.ndc AND o.col = c.col AND (o.y, o.q) = s.before
LEFT JOIN v n ON n.ndc = s.ndc AND n.col = c.col AND (n.y, n.q) = (s.y, s.q)
WHERE was AND now AND coalesce(o.vals, []) IS DISTINCT FROM coalesce(n.vals, [])
