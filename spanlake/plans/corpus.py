"""Audits of a SQL source corpus: lint flags, code references, drift from the catalog,
and report retirement manifests.

The corpus is a table of (path, content) rows, one per file of a source tree.
A project root is a folder ``A_DB/B`` holding the manifest ``B.sqlproj``;
audited files lie below one of its first-level folders.  Pattern tests run
on content whose comments are masked, so commented-out code never counts.
Every test is a native regex or string expression over whole file texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.codes import code, never, ts_lit
from spanlake.functions.text import base_name, mask_comments, path_segment, regex_literal
from spanlake.operators.keyed import number_within
from spanlake.plans.catalog import candidate_roots, catalog_user_objects, last_table_usage
from spanlake.session import scratch_path
from spanlake.sources.publish import PublishedTable, write_audit
from spanlake.sources.tables import read_table

# First-level folders of a project that are never audited.
EXCLUDED_FOLDERS = ["bin", "obj", "Scripts", "Security", "SqlSchemaCompare", "tests"]
EXCLUSION_SEGMENT = "ExclusionFolder"

# Project type folder -> object type it holds (exact, case-sensitive).
FOLDER_TYPES = {
    "Functions": "FUNCTION",
    "Sequences": "SEQUENCE",
    "Stored Procedures": "PROCEDURE",
    "Tables": "TABLE",
    "User Defined Types": "TYPE",
    "Views": "VIEW",
}

LOG_TABLE = "audit.ProcessLog"
LOG_PROCEDURE = "usp_LogStep"

# A manifest and its folder, in any case.
MANIFEST = r"(?i)^([^/]+_DB/([^/]+))/\2\.sqlproj$"


@dataclass(frozen=True)
class RunInfo:
    """Constant metadata stamped on every audit row."""

    run_ts: str = "2024-06-15 00:00:00"
    run_by: str = "audit"
    branch: str = "main"

    def columns(self) -> list[Column]:
        return [ts_lit(self.run_ts).alias("run_ts"), F.lit(self.run_by).alias("run_by"),
                F.lit(self.branch).alias("branch")]


def stamp(df: DataFrame, run: RunInfo) -> DataFrame:
    """Add the run metadata columns in front of every row."""
    return df.select(*run.columns(), *df.columns)


def corpus(files: DataFrame) -> DataFrame:
    """Distinct (path, content) rows: files listed twice count once."""
    return files.select("path", "content").dropDuplicates(["path"])


def folder_type(folder) -> Column:
    f = F.col(folder) if isinstance(folder, str) else folder
    expr = None
    for name, kind in FOLDER_TYPES.items():
        expr = F.when(f == name, F.lit(kind)) if expr is None else expr.when(f == name, F.lit(kind))
    return expr


def type_folder(type_desc) -> Column:
    """Expected project folder of a catalog type; constraints and triggers live in table files."""
    t = F.col(type_desc) if isinstance(type_desc, str) else type_desc
    return (F.when(t.endswith("FUNCTION"), F.lit("Functions"))
            .when(t.endswith("PROCEDURE"), F.lit("Stored Procedures"))
            .when(t == "SEQUENCE_OBJECT", F.lit("Sequences"))
            .when(t == "USER_TABLE", F.lit("Tables"))
            .when(t == "VIEW", F.lit("Views"))
            .when(t.endswith("CONSTRAINT") | t.endswith("TRIGGER"), F.lit("Tables")))


def is_text_search_type(type_desc) -> Column:
    t = F.col(type_desc) if isinstance(type_desc, str) else type_desc
    return t.endswith("CONSTRAINT") | t.endswith("TRIGGER")


def with_path_parts(df: DataFrame) -> DataFrame:
    return (df.withColumn("file_name", path_segment("path", 1))
            .withColumn("folder_name", path_segment("path", 2))
            .withColumn("schema_name", path_segment("path", 3))
            .withColumn("base_name", base_name("file_name")))


def path_parts(files: DataFrame) -> DataFrame:
    return with_path_parts(files.select("path").distinct()).select(
        "path", "file_name", "folder_name", "schema_name", "base_name")


def manifests(files: DataFrame) -> DataFrame:
    """The lower-cased root folder of every project manifest, with the manifest's text in lower case."""
    return files.filter(F.col("path").rlike(MANIFEST)).select(F.lower(F.regexp_extract("path", MANIFEST, 1)).alias("_root"),
                                                              F.lower("content").alias("manifest"))


def in_audited_folders(files: DataFrame) -> DataFrame:
    """``files`` less those that no project's audit covers, judged by the path alone, with the ``root`` they would belong to.

    ``root`` is as written, ``_root`` in lower case; it is a project only if it holds a manifest.
    """
    segs, lower = F.split("path", "/"), F.split(F.lower("path"), "/")
    return (files.filter(F.lower("path").endswith(".sql") & (F.size(segs) >= 4) &
                         ~F.get(lower, 2).isin([f.lower() for f in EXCLUDED_FOLDERS]) &
                         ~F.array_contains(lower, EXCLUSION_SEGMENT.lower()))
            .withColumn("root", F.concat_ws("/", F.get(segs, 0), F.get(segs, 1))).withColumn("_root", F.lower("root")))


def audited(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The ``rows`` (one per path) that belong to a project of ``files``, with their ``root``."""
    return in_audited_folders(rows).join(manifests(files).select("_root"), "_root", "left_semi").drop("_root")


def path_filter(files: DataFrame) -> DataFrame:
    """Distinct audited .sql files with their project root."""
    return audited(files.select("path").distinct(), files)


def masked(files: DataFrame) -> DataFrame:
    return corpus(files).select("path", mask_comments("content").alias("masked"))


def once_per_path(rows: DataFrame) -> DataFrame:
    """Rows worked out file by file, each file once.  A path that is listed twice has the same content, so only results are compared, not texts."""
    return rows.dropDuplicates([rows.columns[0]])


def yn(test: Column) -> Column:
    return F.when(F.coalesce(test, F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))


def declares_object_test(masked_text: Column, kind: Column, schema: Column, name: Column) -> Column:
    """CREATE <type> [schema].[name] with optional brackets and literal names; no closing boundary."""
    pattern = F.concat(F.lit(r"(?i)CREATE\s+"), kind, F.lit(r"\s+\[?"), regex_literal(schema),
                       F.lit(r"\]?\.\[?"), regex_literal(name))
    return F.when(kind.isNull(), F.lit(False)).otherwise(F.regexp_like(masked_text, pattern))


SELECT_STAR = r"(?i)SELECT\s+\*\s+FROM"
EXISTS_SELECT_STAR = r"(?i)EXISTS\s*\(\s*SELECT\s+\*\s+FROM"
AMBIGUOUS_INSERT = r"(?i)INSERT[^(]+(SELECT|VALUES)"


def has_select_star_test(masked_text: Column) -> Column:
    return F.regexp_count(masked_text, F.lit(SELECT_STAR)) > F.regexp_count(masked_text, F.lit(EXISTS_SELECT_STAR))


def has_ambiguous_insert_test(masked_text: Column) -> Column:
    return masked_text.rlike(AMBIGUOUS_INSERT)


def mentions_test(masked_text: Column, literal: str) -> Column:
    return F.lower(masked_text).contains(literal.lower())


def _sql_paths(files: DataFrame) -> DataFrame:
    sql = files.filter(F.lower("path").endswith(".sql"))
    return with_path_parts(sql.select("path", mask_comments("content").alias("masked")))


def declares_object(files: DataFrame) -> DataFrame:
    d = _sql_paths(files)
    test = declares_object_test(F.col("masked"), folder_type("folder_name"), F.col("schema_name"), F.col("base_name"))
    return once_per_path(d.select("path", yn(test).alias("meets_syntax")))


def has_select_star(files: DataFrame) -> DataFrame:
    return once_per_path(_sql_paths(files).select("path", yn(has_select_star_test(F.col("masked"))).alias("contains_select_star")))


def has_ambiguous_insert(files: DataFrame) -> DataFrame:
    return once_per_path(_sql_paths(files).select("path", yn(has_ambiguous_insert_test(F.col("masked"))).alias("contains_ambiguous_insert")))


def log_mentions(files: DataFrame, log_table: str = LOG_TABLE, log_procedure: str = LOG_PROCEDURE) -> DataFrame:
    m = F.col("masked")
    return once_per_path(_sql_paths(files).select(
        "path", yn(mentions_test(m, "DELETED.*")).alias("contains_deleted_star"), yn(mentions_test(m, log_table)).alias("calls_log_table"),
        yn(mentions_test(m, log_procedure)).alias("calls_log_procedure")))


LINT_COLUMNS = ["file_path", "file_name", "folder_name", "schema_name", "object_type", "meets_syntax", "in_manifest",
                "contains_select_star", "contains_deleted_star", "contains_ambiguous_insert", "calls_log_table",
                "calls_log_procedure"]


def file_flags(files: DataFrame, log_table: str = LOG_TABLE, log_procedure: str = LOG_PROCEDURE) -> DataFrame:
    """The flags that a file's own path and text decide, one row per row of ``files`` in an audited folder.

    Flags that do not apply to the type are null.  ``_root`` and ``_name`` are for the manifest's flag.
    """
    scoped = with_path_parts(in_audited_folders(files)).withColumn("masked", mask_comments("content"))
    kind = folder_type("folder_name")
    m = F.col("masked")
    routine = kind.isin("FUNCTION", "PROCEDURE")
    selecting = kind.isin("FUNCTION", "PROCEDURE", "VIEW")
    return scoped.select(
        F.col("path").alias("file_path"), "file_name", "folder_name", "schema_name", kind.alias("object_type"),
        yn(declares_object_test(m, kind, F.col("schema_name"), F.col("base_name"))).alias("meets_syntax"),
        F.when(selecting, yn(has_select_star_test(m))).alias("contains_select_star"),
        F.when(routine, yn(mentions_test(m, "DELETED.*"))).alias("contains_deleted_star"),
        F.when(routine, yn(has_ambiguous_insert_test(m))).alias("contains_ambiguous_insert"),
        F.when(routine, yn(mentions_test(m, log_table))).alias("calls_log_table"),
        F.when(routine, yn(mentions_test(m, log_procedure))).alias("calls_log_procedure"),
        "_root", F.lower("base_name").alias("_name"))


def with_manifest_flag(flags: DataFrame, projects: DataFrame) -> DataFrame:
    """``file_flags`` of the files whose root is one of ``projects`` (as ``manifests`` gives them), with ``in_manifest``."""
    return (flags.join(projects, "_root").withColumn("in_manifest", yn(F.col("manifest").contains(F.col("_name"))))
            .select(*LINT_COLUMNS))


def lint_flags(files: DataFrame, log_table: str = LOG_TABLE, log_procedure: str = LOG_PROCEDURE) -> DataFrame:
    """Seven coding-standard flags per audited file.  File texts stay where they are read; only flags are shuffled."""
    # Folders that differ in case alone are one root.
    projects = manifests(files).groupBy("_root").agg(F.concat_ws("\n", F.collect_set("manifest")).alias("manifest"))
    return with_manifest_flag(once_per_path(file_flags(files, log_table, log_procedure)), projects)


def lint_sql_corpus(files: DataFrame, run: RunInfo = RunInfo()) -> DataFrame:
    return stamp(lint_flags(files), run)


def object_type_of_folder(files: DataFrame, objects: DataFrame) -> DataFrame:
    folders = files.select(F.lit("folder").alias("kind"), path_segment("path", 2).alias("name")).filter(
        F.col("name").isNotNull()).distinct().withColumn("mapped", folder_type("name"))
    types = objects.select(F.lit("type").alias("kind"), F.col("type_desc").alias("name")).distinct().withColumn(
        "mapped", type_folder("name"))
    return folders.unionByName(types)


# Code references to tables.

# A reference through the database variable, [$(D)].S.T: the database, and what follows the dot after it.
REFERENCE = r"(?is)\[\$\(([^)\]]+)\)\]\.(?=(.{1,300}))"
SCHEMA = r"^(?:\[([^\]]+)\]?|([^.\[\]]+)\]?)\.\[?"


def references(files: DataFrame) -> DataFrame:
    """Distinct (path, database, schema, rest) of the references in audited files, lower-cased; ``rest``
    is the text that begins with the table's name."""
    scoped = in_audited_folders(files).select("path", "_root", mask_comments("content").alias("masked"))
    found = F.arrays_zip(F.regexp_extract_all("masked", F.lit(REFERENCE), 1).alias("db"),
                         F.regexp_extract_all("masked", F.lit(REFERENCE), 2).alias("after"))
    refs = scoped.select("path", "_root", F.explode(found).alias("r")).join(manifests(files).select("_root"), "_root", "left_semi").select(
        "path", F.lower("r.db").alias("_db"), F.lower("r.after").alias("_after"))
    schema = F.concat(F.regexp_extract("_after", SCHEMA, 1), F.regexp_extract("_after", SCHEMA, 2))
    return refs.filter(F.col("_after").rlike(SCHEMA)).select(
        "path", "_db", schema.alias("_schema"), F.regexp_replace("_after", SCHEMA, "").alias("_rest")).distinct()


def audited_tables(objects: DataFrame) -> DataFrame:
    return objects.filter((code("type") == "U") & (code("schema_name") != "DELETED")).select(
        "database_name", "schema_name", F.col("object_name").alias("table_name"),
        F.lower("database_name").alias("_db"), F.lower("schema_name").alias("_schema"),
        F.lower("object_name").alias("_table"))


def found_in_code(objects: DataFrame, files: DataFrame) -> DataFrame:
    """Audited tables and the files that refer to them.

    Names are literal text of any characters, so each reference is cut to the lengths that table
    names of its schema have, and joined on equality.  A word boundary must follow the name or
    its closing bracket.
    """
    tables = audited_tables(objects)
    lengths = tables.groupBy("_db", "_schema").agg(F.collect_set(F.length("_table")).alias("_lengths"))
    cuts = (references(files).join(lengths, ["_db", "_schema"])
            .select("path", "_db", "_schema", "_rest", F.explode("_lengths").alias("_n"))
            .withColumn("_table", F.expr("substr(_rest, 1, _n)")).withColumn("_next", F.expr("substr(_rest, _n + 1)")))
    ends = (F.col("_table").rlike(r"\w$") != F.col("_next").rlike(r"^\w")) | F.col("_next").rlike(r"^\]\w")
    return (tables.join(cuts.filter(ends), ["_db", "_schema", "_table"])
            .select("database_name", "schema_name", "table_name", "path").distinct())


def table_usage_audit(objects: DataFrame, files: DataFrame, run: RunInfo = RunInfo(),
                      database: str | None = None) -> DataFrame:
    usage = last_table_usage(objects)
    if database is not None:
        usage = usage.filter(F.lower("database_name") == database.lower())
    hits = (found_in_code(objects, files).select("database_name", "schema_name", "table_name").distinct()
            .withColumn("found_in_code", F.lit("Y")))
    rows = usage.join(hits, ["database_name", "schema_name", "table_name"], "left").select(
        "database_name", F.col("schema_name").alias("reference_schema"), F.col("table_name").alias("reference_table"),
        F.col("last_read").alias("last_used"), "last_update", "found_in_code")
    return stamp(rows, run)


def unused_tables(objects: DataFrame, files: DataFrame) -> DataFrame:
    audit = table_usage_audit(objects, files)
    return audit.filter((F.col("last_used") == never()) & F.col("found_in_code").isNull()).select(
        "database_name", "reference_schema", "reference_table",
        F.when(F.col("last_update") > never(), F.lit("Y")).otherwise(F.lit("N")).alias("any_update"))


# Drift between the catalog and the source tree.

def _objects_with_roots(objects: DataFrame) -> DataFrame:
    """Catalog user objects, one row per candidate root of their own project."""
    return catalog_user_objects(objects).withColumn("root", F.explode(candidate_roots(F.col("project"))))


def file_exists(objects: DataFrame, files: DataFrame) -> DataFrame:
    """Whether an object's expected path root/schema/folder/name.sql exists under any of its roots."""
    o = _objects_with_roots(objects).withColumn("_folder", type_folder("type_desc"))
    o = o.filter(F.col("_folder").isNotNull() & ~is_text_search_type("type_desc"))
    expected = o.withColumn("_path", F.lower(F.concat_ws("/", "root", "schema_name", "_folder",
                                                         F.concat("object_name", F.lit(".sql")))))
    paths = files.select(F.lower("path").alias("_path")).distinct().withColumn("_hit", F.lit(True))
    j = expected.join(paths, "_path", "left")
    return (j.groupBy("database_name", "schema_name", "object_name", "type")
            .agg(yn(F.max(F.coalesce("_hit", F.lit(False)))).alias("exists")))


# Longest part of a name that the search goes by; a longer name is then tested as a whole.
LONGEST_KEY = 128
# Runs of identifier characters of a text, cut so that each run of up to LONGEST_KEY lies whole in a piece; any other character is a piece of its own.
PIECES = (rf"(?U)(?=([\w@#$]{{1,{2 * LONGEST_KEY}}}|[^\w@#$]))(?:[\w@#$]{{1,{LONGEST_KEY}}}|[^\w@#$])")


def search_key(name: Column) -> Column:
    """The longest run of identifier characters in a name, or its first character if it has none.  A text that holds the name holds this in one piece."""
    runs = F.regexp_extract_all(name, F.lit(rf"(?U)[\w@#$]{{1,{LONGEST_KEY}}}"), F.lit(0))
    longest = F.array_max(F.transform(runs, lambda r: F.struct(F.length(r).alias("n"), r.alias("run"))))["run"]
    return F.coalesce(longest, F.left(name, F.lit(1)))


def mentioned_in(objects: DataFrame, files: DataFrame) -> DataFrame:
    """Whether a constraint or trigger is named (as a substring, ignoring case) in the masked text
    of some table file of its schema folder, under any root.

    Exact substring search without testing every name against every file: each folder's texts are cut
    to the lengths that its sought names' keys have, and keys are joined to the cuts on equality.  Where the key isn't the whole name, the files
    found are searched for the name itself.
    """
    o = _objects_with_roots(objects).filter(is_text_search_type("type_desc"))
    o = o.withColumn("_scope", F.lower(F.concat_ws("/", "root", "schema_name", F.lit("Tables"))))
    key = ["database_name", "schema_name", "object_name", "type"]
    names = (o.select(*key, "_scope", F.lower("object_name").alias("_name")).distinct()
             .withColumn("_cut", search_key(F.col("_name"))))
    lengths = names.groupBy("_scope").agg(F.collect_set(F.length("_cut")).alias("_lengths"))
    segs = F.split(F.lower("path"), "/")
    texts = files.filter(F.lower("path").endswith(".sql") & (F.size(segs) >= 5)).select(
        "path", F.concat_ws("/", F.slice(segs, 1, 4)).alias("_scope"), F.lower(mask_comments("content")).alias("_text"))
    pieces = texts.select("path", "_scope", F.explode(F.array_distinct(F.regexp_extract_all("_text", F.lit(PIECES), F.lit(1)))).alias("_piece"))
    starts = F.expr(f"sequence(1, least({LONGEST_KEY}, length(_piece) - _n + 1))")
    cuts = (pieces.join(lengths, "_scope").select("path", "_scope", "_piece", F.explode("_lengths").alias("_n"))
            .filter(F.length("_piece") >= F.col("_n")).select("path", "_scope", "_piece", "_n", F.explode(starts).alias("_at"))
            .select("path", "_scope", F.expr("substr(_piece, _at, _n)").alias("_cut")).distinct())
    found = names.join(cuts, ["_scope", "_cut"])
    whole = found.filter(F.col("_cut") == F.col("_name")).select(*key)
    partly = (found.filter(F.col("_cut") != F.col("_name")).select(*key, "_name", "path").join(texts, "path")
              .filter(F.col("_text").contains(F.col("_name"))).select(*key))
    hits = whole.unionByName(partly).distinct().withColumn("_hit", F.lit(True))
    return o.select(*key).distinct().join(hits, key, "left").select(*key, yn(F.col("_hit")).alias("mentioned"))


def deployed_sources(files: DataFrame, objects: DataFrame, shared_root: str = "SharedCode/SharedCode") -> DataFrame:
    """Every source file of a database project with the number of databases that hold its object.

    A root is the shared one or any ``A_DB/B``, with or without a manifest.  Databases are counted per root, schema and name before they
    meet the files; for the shared root, which serves all databases, over all of them.
    """
    paths = in_audited_folders(files.select("path").distinct()).filter(F.col("_root").rlike("^[^/]+_db/") | (F.col("_root") == shared_root.lower()))
    segs = F.split("path", "/")
    paths = paths.filter(F.size(segs) > 3).select(
        "path", "root", "_root", F.get(segs, 2).alias("schema_name"), F.regexp_replace(path_segment("path", 1), r"(?i)\.sql$", "").alias("object_name"))
    held = (objects.select("database_id", F.lower("schema_name").alias("_schema"), F.lower("object_name").alias("_object"),
                           F.explode(candidate_roots(F.col("project"), shared_root)).alias("_root"))
            .groupBy(F.lower("_root").alias("_root"), "_schema", "_object").agg(F.count_distinct("database_id").alias("databases")))
    keyed = paths.withColumn("_schema", F.lower("schema_name")).withColumn("_object", F.lower("object_name"))
    return keyed.join(held, ["_root", "_schema", "_object"], "left").select(
        "path", "root", "schema_name", "object_name", F.coalesce("databases", F.lit(0).cast("long")).alias("databases"))


def source_control_drift(objects: DataFrame, files: DataFrame, run: RunInfo = RunInfo()) -> DataFrame:
    """Every deployed user object with Y when its source exists under any root of its project, else N."""
    objs = catalog_user_objects(objects)
    key = ["database_name", "schema_name", "object_name", "type"]
    o = _objects_with_roots(objects)
    # Mapped types: root/schema/folder/name.sql; unmapped types: root/schema/name.sql.
    folder = type_folder("type_desc")
    expected = (o.filter(~is_text_search_type("type_desc"))
                .withColumn("_path", F.lower(F.when(folder.isNotNull(),
                                                    F.concat_ws("/", "root", "schema_name", folder,
                                                                F.concat("object_name", F.lit(".sql"))))
                                             .otherwise(F.concat_ws("/", "root", "schema_name",
                                                                    F.concat("object_name", F.lit(".sql")))))))
    paths = files.select(F.lower("path").alias("_path")).distinct()
    by_path = expected.join(paths, "_path", "left_semi").select(*key).distinct()
    by_text = mentioned_in(objects, files).filter(F.col("mentioned") == "Y").select(*key)
    found = by_path.unionByName(by_text).distinct().withColumn("_found", F.lit(True))
    out = objs.join(found, key, "left").select(
        "project", "database_name", "schema_name", "object_name", F.col("type_desc").alias("object_type"),
        "created_ts", "modified_ts", yn(F.col("_found")).alias("found_in_source_control"))
    return stamp(out, run)


# Report retirement.

# A report id holds, as a whole word, 3-4 capitals, an underscore and three digits.
REPORT_ID = r"\b[A-Z]{3,4}_\d{3}\b"
RETIRED_KINDS = ["idx", "proc", "tbl", "vw"]


def report_tokens(ids: DataFrame, col: str = "report_id") -> DataFrame:
    """Validity and three-digit token (the id's last three characters) of each report id."""
    valid = F.coalesce(F.col(col).rlike(REPORT_ID), F.lit(False))
    return ids.select(col, valid.alias("valid"), F.when(valid, F.expr(f"right(`{col}`, 3)")).alias("token"))


def name_digit_windows(files: DataFrame) -> DataFrame:
    """Distinct (path, three-digit window of its file name): the keys a report token is matched on."""
    p = with_path_parts(files.select("path").distinct())
    windows = F.expr("filter(transform(sequence(1, greatest(length(file_name) - 2, 1)), "
                     "i -> substr(file_name, i, 3)), w -> w rlike '^[0-9]{3}$')")
    return p.select("path", "file_name", "folder_name", F.explode(F.array_distinct(windows)).alias("token"))


def retirement_manifest(ids: DataFrame, files: DataFrame) -> DataFrame:
    """Objects of each retired report: files whose name contains the report's token.

    File names are expanded to their three-digit windows, so matching ids to
    files is an equi-join on the token.  Earlier drop scripts are skipped.
    """
    tokens = report_tokens(ids).filter("valid").select("report_id", "token")
    windows = name_digit_windows(files).filter(
        ~F.regexp_replace("file_name", r"\.[^.]*$", "").ilike("Drop_%_objects"))
    m = tokens.join(windows, "token").select(
        "report_id", "path", F.col("folder_name").alias("kind"),
        F.regexp_replace("file_name", r"\.[^.]*$", "").alias("object_name"))
    ok = F.col("kind").isin(RETIRED_KINDS)
    m = m.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("unhandled")))
    numbered = number_within(m.filter(ok), "report_id", "path")
    unhandled = m.filter(~ok).withColumn("ordinal", F.lit(None).cast("int"))
    cols = ["report_id", "ordinal", "kind", "object_name", "path", "status"]
    return numbered.select(*cols).unionByName(unhandled.select(*cols))


def default_report_ids(spark: SparkSession, prefix: str = "REPT", count: int = 1000) -> DataFrame:
    """Ids ``REPT_000`` to ``REPT_999``."""
    return spark.range(count).select(F.format_string(f"{prefix}_%03d", F.col("id")).alias("report_id"))


# Jobs over a folder of tables.

def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sql_files")


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "db_objects")


def path_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return path_filter(_files(spark, folder))


def path_parts_job(spark: SparkSession, folder: str) -> DataFrame:
    return path_parts(_files(spark, folder))


def mask_comments_job(spark: SparkSession, folder: str) -> DataFrame:
    return masked(_files(spark, folder))


def declares_object_job(spark: SparkSession, folder: str) -> DataFrame:
    return declares_object(_files(spark, folder))


def has_select_star_job(spark: SparkSession, folder: str) -> DataFrame:
    return has_select_star(_files(spark, folder))


def has_ambiguous_insert_job(spark: SparkSession, folder: str) -> DataFrame:
    return has_ambiguous_insert(_files(spark, folder))


def log_mentions_job(spark: SparkSession, folder: str) -> DataFrame:
    return log_mentions(_files(spark, folder))


def object_type_of_folder_job(spark: SparkSession, folder: str) -> DataFrame:
    return object_type_of_folder(_files(spark, folder), _objects(spark, folder))


def lint_sql_corpus_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append the lint rows to a fresh audit table below the checkpoint folder and return it."""
    target = scratch_path(spark, "lint-audit")
    write_audit(spark, lint_sql_corpus(_files(spark, folder)), target)
    return PublishedTable(spark, target).read()


def found_in_code_job(spark: SparkSession, folder: str) -> DataFrame:
    return found_in_code(_objects(spark, folder), _files(spark, folder))


def table_usage_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_path(spark, "usage-audit")
    write_audit(spark, table_usage_audit(_objects(spark, folder), _files(spark, folder)), target)
    return PublishedTable(spark, target).read()


def unused_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    return unused_tables(_objects(spark, folder), _files(spark, folder))


def file_exists_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_exists(_objects(spark, folder), _files(spark, folder))


def mentioned_in_job(spark: SparkSession, folder: str) -> DataFrame:
    return mentioned_in(_objects(spark, folder), _files(spark, folder))


def source_control_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    target = scratch_path(spark, "drift-audit")
    write_audit(spark, source_control_drift(_objects(spark, folder), _files(spark, folder)), target)
    return PublishedTable(spark, target).read()


def deployed_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    return deployed_sources(_files(spark, folder), _objects(spark, folder))


def stamped_objects_job(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's user objects with the metadata of an audit run on every row."""
    objects = catalog_user_objects(_objects(spark, folder)).select("database_name", "schema_name", "object_name")
    return stamp(objects, RunInfo()).select(*objects.columns, "run_ts", "run_by", "branch")


def retirement_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    return retirement_manifest(default_report_ids(spark), _files(spark, folder))
