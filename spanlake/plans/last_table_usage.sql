-- Latest index use per user table outside Deleted; null and never read as 1900-01-01.
WITH t AS (SELECT database_name, schema_name, object_name, index_usage FROM db_objects
           WHERE upper(trim(type)) = 'U' AND upper(trim(schema_name)) <> 'DELETED'),
u AS (SELECT t.database_name, t.schema_name, t.object_name,
             coalesce((SELECT max(coalesce(x.last_seek, TIMESTAMP '1900-01-01')) FROM unnest(t.index_usage) AS v(x)), TIMESTAMP '1900-01-01') AS last_seek,
             coalesce((SELECT max(coalesce(x.last_scan, TIMESTAMP '1900-01-01')) FROM unnest(t.index_usage) AS v(x)), TIMESTAMP '1900-01-01') AS last_scan,
             coalesce((SELECT max(coalesce(x.last_lookup, TIMESTAMP '1900-01-01')) FROM unnest(t.index_usage) AS v(x)), TIMESTAMP '1900-01-01') AS last_lookup,
             coalesce((SELECT max(coalesce(x.last_update, TIMESTAMP '1900-01-01')) FROM unnest(t.index_usage) AS v(x)), TIMESTAMP '1900-01-01') AS last_update
      FROM t)
SELECT database_name, schema_name, object_name AS table_name, last_seek, last_scan, last_lookup,
       greatest(last_seek, last_scan, last_lookup) AS last_read, last_update FROM u
