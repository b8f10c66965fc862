-- Audited .sql files below a first-level folder of a project root holding its manifest.
WITH f AS (SELECT DISTINCT path, string_split(path, '/') AS s FROM sql_files),
roots AS (SELECT DISTINCT s[1] || '/' || s[2] AS root FROM f
          WHERE len(s) = 3 AND s[1] LIKE '%\_DB' ESCAPE '\' AND s[3] = s[2] || '.sqlproj')
SELECT f.path, s[1] || '/' || s[2] AS root FROM f
WHERE len(s) >= 4 AND lower(path) LIKE '%.sql' AND s[1] || '/' || s[2] IN (SELECT root FROM roots)
  AND lower(s[3]) NOT IN ('bin', 'obj', 'scripts', 'security', 'sqlschemacompare', 'tests')
  AND NOT list_contains(s, 'ExclusionFolder')
