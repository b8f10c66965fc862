-- Y when masked SQL has INSERT followed by characters other than ( up to SELECT or VALUES.
WITH m AS (SELECT path, regexp_replace(content, '(?s)--[^\n]*|/\*.*?(?:\*/|\z)', ' ', 'g') AS masked
           FROM (SELECT DISTINCT path, content FROM sql_files) WHERE lower(path) LIKE '%.sql')
SELECT path, CASE WHEN regexp_matches(masked, '(?i)INSERT[^(]+(SELECT|VALUES)') THEN 'Y' ELSE 'N' END AS contains_ambiguous_insert
FROM m
