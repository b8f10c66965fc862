-- Waves in which objects can be created: one more than the longest chain of needs, null if a chain meets a cycle.
WITH RECURSIVE o AS (SELECT DISTINCT database_id AS d, object_id AS i, database_name, schema_name, object_name, type, "references" AS refs FROM db_objects
                     WHERE upper(trim(schema_name)) <> 'SYS' AND upper(trim(type)) <> 'SQ'),
r AS (SELECT d, i, lower(coalesce(x.database, database_name)) AS db, lower(x.schema) AS sch, lower(x.object) AS obj
      FROM (SELECT d, i, database_name, unnest(refs) AS x FROM o) WHERE x.server IS NULL),
e AS (SELECT DISTINCT (r.d, r.i) AS a, (o.d, o.i) AS b FROM r JOIN o ON r.db = lower(database_name) AND r.obj = lower(object_name)
      WHERE (r.sch IS NULL OR r.sch = lower(schema_name)) AND (r.d, r.i) <> (o.d, o.i)),
reach AS (SELECT a, b FROM e UNION SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a),
held AS (SELECT DISTINCT a FROM reach WHERE b IN (SELECT a FROM reach WHERE a = b) OR a = b),
chain AS (SELECT a, 2 AS wave FROM e WHERE a NOT IN (SELECT a FROM held)
          UNION SELECT e.a, wave + 1 FROM chain JOIN e ON e.b = chain.a WHERE e.a NOT IN (SELECT a FROM held))
SELECT d AS database_id, i AS object_id, database_name, schema_name, object_name, type,
       (SELECT count(*) FROM e WHERE e.a = (d, i)) AS needs,
       CASE WHEN (d, i) IN (SELECT a FROM held) THEN NULL ELSE coalesce((SELECT max(wave) FROM chain WHERE chain.a = (d, i)), 1) END AS wave
FROM o
