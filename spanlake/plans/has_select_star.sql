-- Y when masked SQL uses SELECT * FROM more often than directly inside EXISTS (.
WITH m AS (SELECT path, regexp_replace(content, '(?s)--[^\n]*|/\*.*?(?:\*/|\z)', ' ', 'g') AS masked
           FROM (SELECT DISTINCT path, content FROM sql_files) WHERE lower(path) LIKE '%.sql')
SELECT path, CASE WHEN len(regexp_extract_all(masked, '(?i)SELECT\s+\*\s+FROM'))
                       > len(regexp_extract_all(masked, '(?i)EXISTS\s*\(\s*SELECT\s+\*\s+FROM')) THEN 'Y' ELSE 'N' END AS contains_select_star
FROM m
