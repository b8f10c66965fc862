"""Hand-built source trees and catalog rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spanlake.functions.text import mask_comments
from spanlake.plans import catalog, corpus
from spanlake.sources.publish import PublishedTable, PublishError, write_audit

ROOT = "Sales_DB/SalesSLN"
OBJECTS = ("database_id bigint, database_name string, project string, schema_name string, object_id bigint, "
           "object_name string, type string, type_desc string, created_ts timestamp_ntz, modified_ts timestamp_ntz, "
           "columns array<struct<name:string,type_name:string,max_length:int,precision:int,scale:int,is_nullable:boolean>>, "
           "index_usage array<struct<index_id:int,last_seek:timestamp_ntz,last_scan:timestamp_ntz,last_lookup:timestamp_ntz,last_update:timestamp_ntz>>, "
           "references array<struct<server:string,database:string,schema:string,object:string>>")
T0 = dt.datetime(2024, 1, 1)


def files(spark, rows):
    manifest = (f"{ROOT}/SalesSLN.sqlproj", "<Build Include='dbo\\Views\\v_star.sql' /> v_inside p_insert p_list")
    return spark.createDataFrame([manifest] + rows, "path string, content string")


def flags(spark, rows):
    out = corpus.lint_flags(files(spark, rows)).collect()
    return {r.file_path.rsplit("/", 1)[-1]: r for r in out}


def test_select_star_cases(spark):
    got = flags(spark, [
        (f"{ROOT}/dbo/Views/v_star.sql", "CREATE VIEW dbo.v_star AS SELECT * FROM t"),
        (f"{ROOT}/dbo/Views/v_comment.sql", "CREATE VIEW dbo.v_comment AS SELECT a FROM t -- SELECT * FROM t"),
        (f"{ROOT}/dbo/Views/v_inside.sql", "CREATE VIEW [dbo].[v_inside] AS SELECT a FROM t WHERE EXISTS ( SELECT * FROM u)"),
    ])
    assert got["v_star.sql"].contains_select_star == "Y"
    assert got["v_comment.sql"].contains_select_star == "N"
    assert got["v_inside.sql"].contains_select_star == "N"
    assert got["v_star.sql"].meets_syntax == "Y" and got["v_inside.sql"].meets_syntax == "Y"
    assert got["v_star.sql"].in_manifest == "Y" and got["v_comment.sql"].in_manifest == "N"
    assert got["v_star.sql"].contains_ambiguous_insert is None


def test_insert_cases_and_scope(spark):
    got = flags(spark, [
        (f"{ROOT}/dbo/Stored Procedures/p_insert.sql", "CREATE PROCEDURE dbo.p_insert AS INSERT INTO t SELECT 1"),
        (f"{ROOT}/dbo/Stored Procedures/p_list.sql", "CREATE PROCEDURE dbo.p_list AS INSERT INTO t (a) SELECT 1"),
        (f"{ROOT}/dbo/Tables/t.sql", "CREATE TABLE dbo.t (a int)"),
        (f"{ROOT}/bin/dbo/Tables/skipped.sql", "CREATE TABLE dbo.skipped (a int)"),
        (f"{ROOT}/dbo/ExclusionFolder/Tables/x.sql", "CREATE TABLE dbo.x (a int)"),
        (f"{ROOT}/dbo/Stored Procedures/p_alter.sql", "CREATE OR ALTER PROCEDURE dbo.p_alter AS SELECT 1"),
    ])
    assert got["p_insert.sql"].contains_ambiguous_insert == "Y"
    assert got["p_list.sql"].contains_ambiguous_insert == "N"
    assert got["t.sql"].contains_ambiguous_insert is None and got["t.sql"].contains_select_star is None
    assert "skipped.sql" not in got and "x.sql" not in got
    assert got["p_alter.sql"].meets_syntax == "N"


def test_mask_comments_edges(spark):
    # Made-up SQL text with nested markers and an unclosed block comment.
    texts = ["a -- b /* c\nd", "a /* b -- c */ d", "a /* never closed\n e", "x--y\r\nz", "no comments"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(mask_comments("t").alias("m"))
    assert [r.m for r in df.collect()] == ["a  \nd", "a   d", "a  ", "x \nz", "no comments"]


def objects(spark, rows):
    return spark.createDataFrame(rows, OBJECTS)


def obj(db, schema, name, type_, desc, refs=(), usage=(), cols=(), project="SalesSLN", db_id=10):
    return (db_id, db, project, schema, hash((db, schema, name)) % 100000, name, type_, desc, T0, T0,
            list(cols), list(usage), list(refs))


def test_found_in_code_positive_case(spark):
    objs = objects(spark, [obj("Sales", "dbo", "Orders", "U", "USER_TABLE"),
                           obj("Sales", "dbo", "OrdersArchive", "U", "USER_TABLE"),
                           obj("Sales", "Deleted", "Old", "U", "USER_TABLE")])
    f = files(spark, [
        (f"{ROOT}/dbo/Views/v1.sql", "SELECT * FROM [$(Sales)].[dbo].[Orders] o"),
        (f"{ROOT}/dbo/Views/v2.sql", "SELECT * FROM [$(sales)].dbo.ORDERS x -- [$(Sales)].dbo.OrdersArchive"),
        (f"{ROOT}/dbo/Views/v3.sql", "SELECT * FROM $(Sales).dbo.OrdersArchive"),
        (f"{ROOT}/dbo/Views/v4.sql", "SELECT * FROM [$(Sales)].[Deleted].[Old]"),
    ])
    got = sorted((r.table_name, r.path.rsplit("/", 1)[-1]) for r in corpus.found_in_code(objs, f).collect())
    assert got == [("Orders", "v1.sql"), ("Orders", "v2.sql")]
    audit = {r.reference_table: r.found_in_code for r in corpus.table_usage_audit(objs, f).collect()}
    assert audit == {"Orders": "Y", "OrdersArchive": None}


def test_usage_defaults_to_never(spark):
    t = dt.datetime(2023, 5, 1)
    objs = objects(spark, [obj("Sales", "dbo", "Unused", "U", "USER_TABLE", usage=[(1, None, None, None, None)]),
                           obj("Sales", "dbo", "Read", "U", "USER_TABLE", usage=[(1, None, t, None, None), (2, None, None, None, t)]),
                           obj("Sales", "dbo", "NoIndex", "U", "USER_TABLE")])
    got = {r.table_name: (r.last_read, r.last_update) for r in catalog.last_table_usage(objs).collect()}
    never = dt.datetime(1900, 1, 1)
    assert got == {"Unused": (never, never), "Read": (t, t), "NoIndex": (never, never)}


def test_name_filter_forms(spark):
    names = spark.createDataFrame([("Sales",), ("SalesArchive",), ("Hr",), ("a,b",)], "database_name string")
    pick = lambda spec: sorted(r.database_name for r in names.filter(catalog.name_filter(F.col("database_name"), spec)).collect())
    assert pick(None) == ["Hr", "Sales", "SalesArchive", "a,b"]
    assert pick("sales%") == ["Sales", "SalesArchive"]
    assert pick("a,b%") == ["a,b"]
    assert pick(" hr , sales,") == ["Hr", "Sales"]
    assert pick("HR") == ["Hr"]


def test_transitive_dependencies_match_brute_force(spark):
    # A chain a <- b <- c, a cycle c <- a, and a null-schema reference d -> a.
    ref = lambda o, s="dbo": (None, None, s, o)
    objs = objects(spark, [obj("Db", "dbo", "a", "V", "VIEW", refs=[ref("c")]),
                           obj("Db", "dbo", "b", "V", "VIEW", refs=[ref("a")]),
                           obj("Db", "dbo", "c", "V", "VIEW", refs=[ref("B")]),
                           obj("Db", "dbo", "d", "V", "VIEW", refs=[ref("a", None)]),
                           obj("Db", "dbo", "e", "V", "VIEW")])
    target = spark.createDataFrame([("Db", "dbo", "a")], "database_name string, schema_name string, object_name string")
    got = {(r.object_name, r.depth) for r in catalog.transitive_dependencies(objs, target).collect()}
    assert got == {("b", 1), ("d", 1), ("c", 2), ("a", 3)}


def test_retirement_manifest_cases(spark):
    f = spark.createDataFrame([("Reports/P/proc/a_001.sql", ""), ("Reports/P/misc/b_001.sql", ""),
                               ("Reports/P/vw/c_002.sql", ""), ("Reports/P/proc/Drop_001_objects.sql", ""),
                               ("Reports/P/tbl/t_0012.sql", "")],
                              "path string, content string")
    ids = spark.createDataFrame([("REPT_001",), ("rept_001",)], "report_id string")
    got = {r.path.rsplit("/", 1)[-1]: (r.report_id, r.ordinal, r.kind, r.object_name, r.status)
           for r in corpus.retirement_manifest(ids, f).collect()}
    assert got == {"a_001.sql": ("REPT_001", 1, "proc", "a_001", "ok"),
                   "t_0012.sql": ("REPT_001", 2, "tbl", "t_0012", "ok"),
                   "b_001.sql": ("REPT_001", None, "misc", "b_001", "unhandled")}


def test_publish_failure_keeps_old_rows(spark, scratch):
    table = PublishedTable(spark, f"{scratch}/t")
    old = spark.createDataFrame([(1,), (2,)], "a int")
    table.replace(old)
    with pytest.raises(PublishError):
        table.replace(spark.createDataFrame([(3,)], "a int"), expected_rows=5)
    assert sorted(r.a for r in table.read().collect()) == [1, 2]


def test_audit_append_then_truncate(spark, scratch):
    rows = spark.createDataFrame([(1,), (2,)], "a int")
    target = f"{scratch}/audit"
    assert write_audit(spark, rows, target) == 2
    write_audit(spark, rows, target)
    assert sorted(r.a for r in PublishedTable(spark, target).read().collect()) == [1, 1, 2, 2]
    write_audit(spark, rows, target, truncate=True)
    assert sorted(r.a for r in PublishedTable(spark, target).read().collect()) == [1, 2]


def test_mentioned_in_substrings(spark):
    objs = objects(spark, [obj("Sales", "dbo", "PK_Orders", "PK", "PRIMARY_KEY_CONSTRAINT"),
                           obj("Sales", "dbo", "DF_Ship", "D", "DEFAULT_CONSTRAINT"),
                           obj("Sales", "dbo", "UQ", "UQ", "UNIQUE_CONSTRAINT"),
                           obj("Sales", "dbo", "TR Odd Name", "TR", "SQL_TRIGGER"),
                           obj("Sales", "dbo", "FK_Missing", "F", "FOREIGN_KEY_CONSTRAINT"),
                           obj("Sales", "stage", "PK_Orders", "PK", "PRIMARY_KEY_CONSTRAINT")])
    f = files(spark, [
        (f"{ROOT}/dbo/Tables/Orders.sql", "CREATE TABLE dbo.Orders (a int CONSTRAINT pk_orders_2 PRIMARY KEY) -- DF_Ship"),
        (f"{ROOT}/dbo/Tables/Ship.sql", "CREATE TABLE dbo.Ship (b int CONSTRAINT [UQ] UNIQUE); CREATE TRIGGER [tr odd name]"),
        (f"{ROOT}/dbo/Views/FK_Missing.sql", "FK_Missing"),
    ])
    got = {(r.schema_name, r.object_name): r.mentioned for r in corpus.mentioned_in(objs, f).collect()}
    assert got == {("dbo", "PK_Orders"): "Y", ("dbo", "DF_Ship"): "N", ("dbo", "UQ"): "Y",
                   ("dbo", "TR Odd Name"): "Y", ("dbo", "FK_Missing"): "N", ("stage", "PK_Orders"): "N"}


def test_number_within_matches_row_number(spark):
    from pyspark.sql import Window
    from spanlake.operators.keyed import number_within
    # One hot key holding most rows, spread over several range partitions.
    rows = [("hot", f"p{i:05d}") for i in range(3000)] + [(f"k{i % 7}", f"q{i:04d}") for i in range(200)]
    df = spark.createDataFrame(rows, "report_id string, path string")
    got = number_within(df, "report_id", "path", partitions=8)
    want = df.withColumn("ordinal", F.row_number().over(Window.partitionBy("report_id").orderBy("path")))
    assert sorted(tuple(r) for r in got.select("report_id", "path", "ordinal").collect()) == \
        sorted(tuple(r) for r in want.collect())


def test_projects_are_found_in_any_case(spark):
    got = flags(spark, [("sales_db/salessln/dbo/Views/v_star.sql", "CREATE VIEW dbo.v_star AS SELECT 1 AS a"),
                        ("Sales_DB/SalesSLN/dbo/exclusionFOLDER/v_star2.sql", "x"), ("Stock_DB/StockSLN/dbo/Views/v_star3.sql", "x")])
    assert list(got) == ["v_star.sql"] and got["v_star.sql"].in_manifest == "Y" and got["v_star.sql"].meets_syntax == "Y"


def test_names_of_any_kind_are_found_in_texts(spark):
    names = ["x", "ck_total", "CK Total (net)", "ß_größe", "--", "k" * 300, "ck_missing", "tail_of_it"]
    objs = objects(spark, [obj("Sales", "dbo", n, "C ", "CHECK_CONSTRAINT") for n in names])
    # A literal of two million characters holds the last name near its end.
    literal = "0a" * 1_000_000 + "tail_of_it" + "f" * 500
    texts = ["CREATE TABLE t (a int CONSTRAINT [ck_total_x] CHECK (a > 0))", "ALTER ... [ck total (net)] -- ck_missing", f"INSERT 'SS_GRÖSSE ß_GRÖßE {'K' * 301}'", literal]
    files_ = spark.createDataFrame([(f"{ROOT}/dbo/Tables/t{i}.sql", t) for i, t in enumerate(texts)], "path string, content string")
    got = {r.object_name: r.mentioned for r in corpus.mentioned_in(objs, files_).collect()}
    assert got == {n: "N" if n in ("--", "ck_missing") else "Y" for n in names}
