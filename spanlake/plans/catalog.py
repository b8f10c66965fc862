"""Database catalog audits over a catalog snapshot.

The snapshot has one row per object of every database: names, type, dates,
and three nested lists (columns, index usage, and the entities the object
references).  Dependency questions read the references as an edge table;
column questions read the column lists of user tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.codes import code, never
from spanlake.functions.text import split_list
from spanlake.session import checkpointed
from spanlake.sources.tables import read_table

SYSTEM_DATABASE_IDS = 4
EDGE_COLUMNS = ["referencing_database", "referencing_schema", "referencing_object", "referenced_server",
                "referenced_database", "referenced_schema", "referenced_object"]


def catalog_user_objects(objects: DataFrame) -> DataFrame:
    """User objects of every database: no ``sys`` schema objects and no queues."""
    return (objects.filter((code("schema_name") != "SYS") & (code("type") != "SQ"))
            .select("database_name", "project", "schema_name", "object_name", "type", "type_desc",
                    "created_ts", "modified_ts"))


def dependency_edges(objects: DataFrame) -> DataFrame:
    """Every reference of every object as an edge; a missing referenced database is the referrer's."""
    refs = objects.filter(F.col("database_id") > SYSTEM_DATABASE_IDS).select(
        "database_name", "schema_name", "object_name", F.explode("references").alias("r"))
    return refs.select(F.col("database_name").alias("referencing_database"),
                       F.col("schema_name").alias("referencing_schema"),
                       F.col("object_name").alias("referencing_object"),
                       F.col("r.server").alias("referenced_server"),
                       F.coalesce(F.col("r.database"), F.col("database_name")).alias("referenced_database"),
                       F.col("r.schema").alias("referenced_schema"),
                       F.col("r.object").alias("referenced_object"))


def name_filter(name: Column, spec: str | None) -> Column:
    """A database-name filter: null = all; with ``%`` one case-insensitive LIKE pattern (commas
    literal); with a comma a list of trimmed names; else one name; all case-insensitive."""
    if spec is None:
        return F.lit(True)
    if "%" in spec:
        return name.ilike(spec)
    if "," in spec:
        items = [i.strip().lower() for i in spec.split(",")]
        return F.lower(name).isin([i for i in items if i])
    return F.lower(name) == spec.lower()


def database_names(objects: DataFrame, spec: str | None = None) -> DataFrame:
    names = objects.select("database_name").distinct()
    return names.filter(name_filter(F.col("database_name"), spec))


def rpt_table_names(objects: DataFrame) -> DataFrame:
    """The default name list: every user table of schema ``rpt``."""
    return objects.filter((code("type") == "U") & (F.col("schema_name") == "rpt")).select(
        F.lower("object_name").alias("_name")).distinct()


def object_dependencies(objects: DataFrame, names: str | DataFrame | None = None,
                        databases: str | None = None) -> DataFrame:
    """Direct referrers (one hop) of the named objects, sorted by referencing database, schema, object.

    ``names`` is a comma list, or a DataFrame with a ``_name`` column; repeated
    names add no rows because the list is applied as a semi-join.
    """
    if names is None:
        wanted = rpt_table_names(objects)
    elif isinstance(names, str):
        items = sorted({i.strip().lower() for i in names.split(",")})
        wanted = objects.sparkSession.createDataFrame([(i,) for i in items], "_name string")
    else:
        wanted = names
    edges = dependency_edges(objects).filter(name_filter(F.col("referencing_database"), databases))
    hit = edges.withColumn("_name", F.lower("referenced_object")).join(wanted, "_name", "left_semi")
    return hit.select(*EDGE_COLUMNS).orderBy("referencing_database", "referencing_schema", "referencing_object")


def transitive_dependencies(objects: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Every object depending on ``target`` through a chain of references, with its least depth.

    Breadth-first search as iterated joins of the frontier with the edge
    table; each level is checkpointed to the shared checkpoint folder so the
    plan does not grow with the depth.  A null referenced schema matches any
    schema.  Stops when a level adds no node.
    """
    spark = objects.sparkSession
    e = dependency_edges(objects).select(
        F.lower("referencing_database").alias("src_db"), F.lower("referencing_schema").alias("src_schema"),
        F.lower("referencing_object").alias("src_obj"), F.lower("referenced_database").alias("dst_db"),
        F.lower("referenced_schema").alias("dst_schema"), F.lower("referenced_object").alias("dst_obj")).distinct()
    e = checkpointed(e)
    if target is None:
        first = objects.agg(F.min(F.struct("database_name", "object_name", "schema_name")).alias("t"))
        target = first.select(F.col("t.database_name").alias("database_name"),
                              F.col("t.schema_name").alias("schema_name"),
                              F.col("t.object_name").alias("object_name"))
    frontier = target.select(F.lower("database_name").alias("db"), F.lower("schema_name").alias("sch"),
                             F.lower("object_name").alias("obj"))
    levels: list[DataFrame] = []
    while True:
        step = (e.join(frontier, (e["dst_db"] == frontier["db"]) & (e["dst_obj"] == frontier["obj"]) &
                       (e["dst_schema"].isNull() | (e["dst_schema"] == frontier["sch"])))
                .select(F.col("src_db").alias("db"), F.col("src_schema").alias("sch"),
                        F.col("src_obj").alias("obj")).distinct())
        if levels:
            found = reduce(DataFrame.unionByName, levels).select("db", "sch", "obj")
            step = step.join(found, ["db", "sch", "obj"], "left_anti")
        step = checkpointed(step.withColumn("depth", F.lit(len(levels) + 1)))
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step.select("db", "sch", "obj")
    if not levels:
        return spark.createDataFrame([], "database_name string, schema_name string, object_name string, depth int")
    found = reduce(DataFrame.unionByName, levels)
    return found.select(F.col("db").alias("database_name"), F.col("sch").alias("schema_name"),
                        F.col("obj").alias("object_name"), F.col("depth").cast("int").alias("depth"))


def needed_objects(objects: DataFrame) -> DataFrame:
    """(object, needed) pairs of different objects, each as a struct of database_id and object_id.

    An element of ``references`` names what it needs by database (its own if null), schema (any if null) and object, ignoring case; on
    another server it names nothing here.
    """
    named = objects.select(F.struct("database_id", "object_id").alias("needed"), F.lower("database_name").alias("_db"),
                           F.lower("schema_name").alias("_schema"), F.lower("object_name").alias("_obj"))
    refs = (objects.select(F.struct("database_id", "object_id").alias("object"), "database_name",
                           F.explode("references").alias("r")).filter(F.col("r.server").isNull())
            .select("object", F.lower(F.coalesce("r.database", "database_name")).alias("_db"), F.lower("r.schema").alias("_in"),
                    F.lower("r.object").alias("_obj")).distinct())
    return (refs.join(named, ["_db", "_obj"]).filter(F.coalesce(F.col("_in") == F.col("_schema"), F.lit(True)) & (F.col("object") != F.col("needed")))
            .select("object", "needed").distinct())


def deployment_order(objects: DataFrame) -> DataFrame:
    """Every user object with the ``wave`` in which it can be created, after all that it refers to, and how many objects it ``needs``.

    Waves are peeled off: what needs nothing that is left comes next, and the needs it meets are dropped.  What still needs something when no
    object comes free lies on a cycle or behind one, and has no wave.  Each round reads only the needs that are left, from
    the checkpoint folder.
    """
    shown = ["database_id", "object_id", "database_name", "schema_name", "object_name", "type"]
    users = (objects.filter((code("schema_name") != "SYS") & (code("type") != "SQ")).select(*shown, "references")
             .dropDuplicates(["database_id", "object_id"]))
    left = checkpointed(needed_objects(users))
    needs = left.groupBy("object").agg(F.count("*").alias("needs"))
    waves = [left.select(F.col("needed").alias("object")).distinct().join(left, "object", "left_anti").withColumn("wave", F.lit(1))]
    while True:
        ready = waves[-1].select(F.col("object").alias("needed"))
        still = checkpointed(left.join(ready, "needed", "left_anti"))
        free = checkpointed(left.select("object").distinct().join(still, "object", "left_anti").withColumn("wave", F.lit(len(waves) + 1)))
        if free.isEmpty():
            break
        waves.append(free)
        left = still
    placed = reduce(DataFrame.unionByName, waves[1:], waves[0])
    keyed = users.withColumn("object", F.struct("database_id", "object_id")).join(needs, "object", "left").join(placed, "object", "left")
    return keyed.select(*shown, F.coalesce("needs", F.lit(0).cast("long")).alias("needs"), F.when(F.col("needs").isNull(), 1).otherwise(F.col("wave")).alias("wave"))


def last_table_usage(objects: DataFrame) -> DataFrame:
    """Per user table outside schema ``Deleted``: latest seek, scan, lookup and update (null and
    none read as 1900-01-01); last read is the latest of the three reads.  Each maximum is taken
    over the table's own usage list, so no shuffle is needed."""
    t = objects.filter((code("type") == "U") & (code("schema_name") != "DELETED"))

    def latest(field: str) -> Column:
        values = F.transform("index_usage", lambda u: F.coalesce(u[field], never()))
        return F.coalesce(F.array_max(values), never())

    return t.select("database_name", "schema_name", F.col("object_name").alias("table_name"),
                    latest("last_seek").alias("last_seek"), latest("last_scan").alias("last_scan"),
                    latest("last_lookup").alias("last_lookup"), latest("last_update").alias("last_update")
                    ).withColumn("last_read", F.greatest("last_seek", "last_scan", "last_lookup")).select(
        "database_name", "schema_name", "table_name", "last_seek", "last_scan", "last_lookup", "last_read",
        "last_update")


def approx_distinct_referrers(objects: DataFrame) -> DataFrame:
    """Distinct referring objects and edges per lower-cased referenced name.

    Edges are counted per (name, referrer) first, so a name that very many objects refer to is
    spread over its referrers before its rows meet.
    """
    e = dependency_edges(objects)
    return (e.groupBy(F.lower("referenced_object").alias("referenced_object"), "referencing_database",
                      "referencing_schema", "referencing_object").agg(F.count("*").alias("_edges"))
            .groupBy("referenced_object").agg(F.count("*").alias("referrers"), F.sum("_edges").alias("edges")))


# Column properties.

def catalog_columns(objects: DataFrame) -> DataFrame:
    """One row per column of every user table, with matching keys (lower-cased, right-trimmed)."""
    t = objects.filter(code("type") == "U")
    return t.select("database_name", "schema_name", "object_name", F.posexplode("columns").alias("_pos", "c")).select(
        F.lower(F.rtrim("database_name")).alias("_db"), F.lower(F.rtrim("schema_name")).alias("_schema"),
        F.lower(F.rtrim("object_name")).alias("_table"), "object_name", "_pos",
        F.col("c.name").alias("column_name"), F.lower(F.rtrim("c.name")).alias("_col"),
        F.upper("c.type_name").alias("type_name"), F.col("c.max_length").alias("max_length"),
        F.col("c.precision").alias("precision"), F.col("c.scale").alias("scale"),
        F.when(F.col("c.is_nullable"), F.lit("NULL")).otherwise(F.lit("NOT NULL")).alias("nullability"))


def _request_keys(requests: DataFrame) -> DataFrame:
    cols = F.coalesce(F.col("columns"), F.lit("ALL"))
    listed = F.when(F.upper(F.trim(cols)) == "ALL", F.array().cast("array<string>")).otherwise(
        F.transform(split_list(cols), lambda x: F.lower(F.rtrim(x))))
    return requests.select("request_id", F.col("table").alias("table_name"),
                           F.lower(F.rtrim("database")).alias("_db"),
                           F.lower(F.rtrim(F.coalesce("schema", F.lit("dbo")))).alias("_schema"),
                           F.lower(F.rtrim("table")).alias("_table"), listed.alias("_listed"))


def validate_column_requests(objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request: 1 no database, 2 no object in the schema, 3 no such table, 4 a listed column
    missing, else 0.  Each level is a join against the distinct keys of the catalog."""
    r = _request_keys(requests)
    dbs = objects.select(F.lower(F.rtrim("database_name")).alias("_db")).distinct().withColumn("_has_db", F.lit(True))
    schemas = objects.select(F.lower(F.rtrim("database_name")).alias("_db"),
                             F.lower(F.rtrim("schema_name")).alias("_schema")).distinct().withColumn("_has_schema", F.lit(True))
    tables = (objects.filter(code("type") == "U")
              .select(F.lower(F.rtrim("database_name")).alias("_db"), F.lower(F.rtrim("schema_name")).alias("_schema"),
                      F.lower(F.rtrim("object_name")).alias("_table")).distinct().withColumn("_has_table", F.lit(True)))
    cols = catalog_columns(objects).select("_db", "_schema", "_table", "_col").distinct()
    wanted = r.select("request_id", "_db", "_schema", "_table", F.explode("_listed").alias("_col"))
    missing = (wanted.join(cols.withColumn("_found", F.lit(True)), ["_db", "_schema", "_table", "_col"], "left")
               .filter(F.col("_found").isNull()).select("request_id").distinct().withColumn("_missing", F.lit(True)))
    j = (r.join(dbs, "_db", "left").join(schemas, ["_db", "_schema"], "left")
         .join(tables, ["_db", "_schema", "_table"], "left").join(missing, "request_id", "left"))
    state = (F.when(F.col("_has_db").isNull(), 1).when(F.col("_has_schema").isNull(), 2)
             .when(F.col("_has_table").isNull(), 3).when(F.col("_missing").isNotNull(), 4).otherwise(0))
    return j.select("request_id", state.cast("int").alias("state"))


def column_properties(objects: DataFrame, requests: DataFrame) -> DataFrame:
    """Column properties of every requested table; a failing request gives one row with its state."""
    r = _request_keys(requests)
    states = validate_column_requests(objects, requests)
    good = r.join(states.filter(F.col("state") == 0), "request_id")
    cols = catalog_columns(objects)
    matched = (good.join(cols.drop("object_name"), ["_db", "_schema", "_table"])
               .filter((F.size("_listed") == 0) | F.array_contains("_listed", F.col("_col"))))
    props = matched.select("request_id", "table_name", "column_name", "type_name", "max_length", "precision",
                           "scale", "nullability", F.lit(0).alias("state"))
    failed = (r.join(states.filter(F.col("state") != 0), "request_id")
              .select("request_id", "table_name", F.lit(None).cast("string").alias("column_name"),
                      F.lit(None).cast("string").alias("type_name"), F.lit(None).cast("int").alias("max_length"),
                      F.lit(None).cast("int").alias("precision"), F.lit(None).cast("int").alias("scale"),
                      F.lit(None).cast("string").alias("nullability"), "state"))
    return props.unionByName(failed).withColumn("state", F.col("state").cast("int"))


def candidate_roots(project: Column, shared_root: str = "SharedCode/SharedCode") -> Column:
    """Where a project's sources may be: ``P less its last three characters + _DB/ + P``, and the shared root."""
    own = F.concat(F.left(project, F.greatest(F.length(project) - 3, F.lit(0))), F.lit("_DB/"), project)
    return F.when(project.isNull(), F.array(F.lit(shared_root))).otherwise(F.array(own, F.lit(shared_root)))


def project_roots(objects: DataFrame) -> DataFrame:
    """Candidate source roots of each database's projects, one row per database and root."""
    d = objects.select("database_name", "project").distinct()
    return (d.select("database_name", "project", F.explode(candidate_roots(F.col("project"))).alias("root"))
            .groupBy("database_name", "root").agg(F.min("project").alias("project"))
            .select("database_name", "project", "root"))


def split_name_lists(lists: DataFrame, key: str = "database_name", col: str = "list") -> DataFrame:
    """Each comma list as (key, position, trimmed item); empty items are kept."""
    return lists.select(key, F.posexplode(split_list(col)).alias("position", "item"))


# Jobs over a folder of tables.

def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "db_objects")


def catalog_user_objects_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_user_objects(_objects(spark, folder)).orderBy("database_name", "schema_name", "object_name")


def dependency_edges_job(spark: SparkSession, folder: str) -> DataFrame:
    return dependency_edges(_objects(spark, folder))


def object_dependencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return object_dependencies(_objects(spark, folder))


def transitive_dependencies_job(spark: SparkSession, folder: str) -> DataFrame:
    return transitive_dependencies(_objects(spark, folder))


def name_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return database_names(_objects(spark, folder), None)


def last_table_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return last_table_usage(_objects(spark, folder))


def approx_distinct_referrers_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_referrers(_objects(spark, folder))


def deployment_order_job(spark: SparkSession, folder: str) -> DataFrame:
    return deployment_order(_objects(spark, folder))


def project_roots_job(spark: SparkSession, folder: str) -> DataFrame:
    return project_roots(_objects(spark, folder))


def broken_references(objects: DataFrame) -> DataFrame:
    """Dependency edges whose referenced object is absent from the catalog (names compared
    case-insensitively; a null referenced schema matches any schema), for cleanup before drops.  References to other
    servers are left out: the catalog never holds their objects."""
    e = dependency_edges(objects).filter(F.col("referenced_server").isNull())
    known = objects.select(F.lower("database_name").alias("_db"), F.lower("schema_name").alias("_schema"),
                           F.lower("object_name").alias("_obj")).distinct()
    keyed = e.withColumn("_db", F.lower("referenced_database")).withColumn("_obj", F.lower("referenced_object"))
    with_schema = keyed.filter(F.col("referenced_schema").isNotNull()).withColumn("_schema", F.lower("referenced_schema"))
    missing_exact = with_schema.join(known, ["_db", "_schema", "_obj"], "left_anti")
    missing_any = (keyed.filter(F.col("referenced_schema").isNull())
                   .join(known.select("_db", "_obj").distinct(), ["_db", "_obj"], "left_anti"))
    return missing_exact.select(*EDGE_COLUMNS).unionByName(missing_any.select(*EDGE_COLUMNS))


def broken_references_job(spark: SparkSession, folder: str) -> DataFrame:
    return broken_references(_objects(spark, folder))
