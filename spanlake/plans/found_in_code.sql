-- Each user table (outside Deleted) and audited file whose masked text names it as [$(D)].S.T,
-- tested pair by pair with a literal pattern.
WITH f AS (SELECT DISTINCT path, content, string_split(path, '/') AS s FROM sql_files),
roots AS (SELECT DISTINCT s[1] || '/' || s[2] AS root FROM f
          WHERE len(s) = 3 AND s[1] LIKE '%\_DB' ESCAPE '\' AND s[3] = s[2] || '.sqlproj'),
scope AS (SELECT path, regexp_replace(content, '(?s)--[^\n]*|/\*.*?(?:\*/|\z)', ' ', 'g') AS masked FROM f
          WHERE len(s) >= 4 AND lower(path) LIKE '%.sql' AND s[1] || '/' || s[2] IN (SELECT root FROM roots)
            AND lower(s[3]) NOT IN ('bin', 'obj', 'scripts', 'security', 'sqlschemacompare', 'tests')
            AND NOT list_contains(s, 'ExclusionFolder')),
t AS (SELECT DISTINCT database_name, schema_name, object_name AS table_name FROM db_objects
      WHERE upper(trim(type)) = 'U' AND upper(trim(schema_name)) <> 'DELETED')
SELECT DISTINCT t.database_name, t.schema_name, t.table_name, scope.path
FROM t, scope
WHERE regexp_matches(scope.masked, '(?i)\[\$\(' || regexp_replace(t.database_name, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g')
      || '\)\]\.\[?' || regexp_replace(t.schema_name, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g')
      || '\]?\.\[?' || regexp_replace(t.table_name, '([\\^$.|?*+()\[\]{}])', '\\\1', 'g') || '\]?\b')
