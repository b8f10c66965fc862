-- User objects of every database, without sys-schema objects or queues.
SELECT database_name, project, schema_name, object_name, type, type_desc, created_ts, modified_ts
FROM db_objects WHERE upper(trim(schema_name)) <> 'SYS' AND upper(trim(type)) <> 'SQ'
ORDER BY database_name, schema_name, object_name
