-- Y when the masked file declares CREATE <folder type> [schema].[name] as its path says.
WITH m AS (SELECT path, string_split(path, '/') AS s,
                  regexp_replace(content, '(?s)--[^\n]*|/\*.*?(?:\*/|\z)', ' ', 'g') AS masked
           FROM (SELECT DISTINCT path, content FROM sql_files) WHERE lower(path) LIKE '%.sql'),
t AS (SELECT path, masked,
             CASE CASE WHEN len(s) >= 2 THEN s[-2] END WHEN 'Functions' THEN 'FUNCTION' WHEN 'Sequences' THEN 'SEQUENCE'
                  WHEN 'Stored Procedures' THEN 'PROCEDURE' WHEN 'Tables' THEN 'TABLE'
                  WHEN 'User Defined Types' THEN 'TYPE' WHEN 'Views' THEN 'VIEW' END AS kind,
             CASE WHEN len(s) >= 3 THEN s[-3] END AS sch,
             regexp_replace(s[-1], '(?i)\.(sql|sqlproj)$', '') AS base
      FROM m)
SELECT path, CASE WHEN kind IS NOT NULL AND regexp_matches(masked,
           '(?i)CREATE\s+' || kind || '\s+\[?' || regexp_replace(sch, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g')
           || '\]?\.\[?' || regexp_replace(base, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g')) THEN 'Y' ELSE 'N' END AS meets_syntax
FROM t
