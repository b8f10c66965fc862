-- Source files of database projects and the databases that hold their object.
WITH f AS (SELECT DISTINCT path, string_split(path, '/') AS s FROM sql_files WHERE lower(path) LIKE '%.sql'),
k AS (SELECT path, s[1] || '/' || s[2] AS root, s[3] AS schema_name, regexp_replace(s[-1], '(?i)\.sql$', '') AS object_name FROM f
      WHERE len(s) >= 4 AND (lower(s[1] || '/' || s[2]) = 'sharedcode/sharedcode' OR lower(s[1]) LIKE '_%\_db' ESCAPE '\')
        AND lower(s[3]) NOT IN ('bin', 'obj', 'scripts', 'security', 'sqlschemacompare', 'tests')
        AND NOT list_contains(string_split(lower(path), '/'), 'exclusionfolder'))
SELECT path, root, schema_name, object_name,
       (SELECT count(DISTINCT database_id) FROM db_objects o
        WHERE lower(o.schema_name) = lower(k.schema_name) AND lower(o.object_name) = lower(k.object_name)
          AND (lower(root) = 'sharedcode/sharedcode'
               OR lower(root) = lower(substr(project, 1, greatest(length(project) - 3, 0)) || '_DB/' || project))) AS databases
FROM k
