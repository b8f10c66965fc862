-- Whether each mapped (non text-search) user object has root/schema/folder/name.sql under a project root.
WITH o AS (SELECT database_name, project, schema_name, object_name, type,
                  CASE WHEN type_desc LIKE '%FUNCTION' THEN 'Functions' WHEN type_desc LIKE '%PROCEDURE' THEN 'Stored Procedures'
                       WHEN type_desc = 'SEQUENCE_OBJECT' THEN 'Sequences' WHEN type_desc = 'USER_TABLE' THEN 'Tables'
                       WHEN type_desc = 'VIEW' THEN 'Views' END AS folder
           FROM db_objects WHERE upper(trim(schema_name)) <> 'SYS' AND upper(trim(type)) <> 'SQ'
             AND NOT (type_desc LIKE '%CONSTRAINT' OR type_desc LIKE '%TRIGGER')),
r AS (SELECT DISTINCT project, substr(project, 1, greatest(length(project) - 3, 0)) || '_DB/' || project AS root
      FROM db_objects WHERE project IS NOT NULL
      UNION SELECT DISTINCT project, 'SharedCode/SharedCode' FROM db_objects)
SELECT o.database_name, o.schema_name, o.object_name, o.type,
       CASE WHEN bool_or(lower(r.root || '/' || o.schema_name || '/' || o.folder || '/' || o.object_name || '.sql')
                         IN (SELECT lower(path) FROM sql_files)) THEN 'Y' ELSE 'N' END AS exists
FROM o JOIN r ON r.project IS NOT DISTINCT FROM o.project WHERE o.folder IS NOT NULL
GROUP BY 1, 2, 3, 4
