-- Dependency edges whose referenced object is not in the catalog (null schema matches any schema).
WITH e AS (
    SELECT database_name AS referencing_database, schema_name AS referencing_schema, object_name AS referencing_object,
           r.server AS referenced_server, coalesce(r.database, database_name) AS referenced_database,
           r.schema AS referenced_schema, r.object AS referenced_object
    FROM (SELECT database_name, schema_name, object_name, unnest("references") AS r FROM db_objects WHERE database_id > 4))
SELECT * FROM e
WHERE referenced_server IS NULL AND NOT EXISTS (SELECT 1 FROM db_objects o
                  WHERE lower(o.database_name) = lower(e.referenced_database) AND lower(o.object_name) = lower(e.referenced_object)
                    AND (e.referenced_schema IS NULL OR lower(o.schema_name) = lower(e.referenced_schema)))
