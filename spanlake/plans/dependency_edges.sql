-- Every reference element of every object as an edge; a null referenced database is the referrer's.
SELECT database_name AS referencing_database, schema_name AS referencing_schema, object_name AS referencing_object,
       r.server AS referenced_server, coalesce(r.database, database_name) AS referenced_database,
       r.schema AS referenced_schema, r.object AS referenced_object
FROM (SELECT database_name, schema_name, object_name, unnest("references") AS r FROM db_objects WHERE database_id > 4)
