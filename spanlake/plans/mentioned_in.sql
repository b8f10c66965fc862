-- Whether each constraint or trigger is named in the masked text of a table file of its schema folder.
WITH o AS (SELECT DISTINCT database_name, project, schema_name, object_name, type FROM db_objects
           WHERE upper(trim(schema_name)) <> 'SYS' AND upper(trim(type)) <> 'SQ'
             AND (type_desc LIKE '%CONSTRAINT' OR type_desc LIKE '%TRIGGER')),
r AS (SELECT DISTINCT project, substr(project, 1, greatest(length(project) - 3, 0)) || '_DB/' || project AS root
      FROM db_objects WHERE project IS NOT NULL
      UNION SELECT DISTINCT project, 'SharedCode/SharedCode' FROM db_objects),
f AS (SELECT path, lower(regexp_replace(content, '(?s)--[^\n]*|/\*.*?(?:\*/|\z)', ' ', 'g')) AS masked
      FROM (SELECT DISTINCT path, content FROM sql_files) WHERE lower(path) LIKE '%.sql')
SELECT o.database_name, o.schema_name, o.object_name, o.type,
       CASE WHEN EXISTS (SELECT 1 FROM r JOIN f ON starts_with(lower(f.path), lower(r.root || '/' || o.schema_name || '/Tables/'))
                         WHERE r.project IS NOT DISTINCT FROM o.project AND contains(f.masked, lower(o.object_name)))
            THEN 'Y' ELSE 'N' END AS mentioned
FROM o
