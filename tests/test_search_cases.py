"""Searches over chains and names that need their whole input, on rows made up for each case."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from spanlake.functions.drug import bad_decimal, implied_decimal
from spanlake.operators.keyed import number_within
from spanlake.plans import catalog, classifier, corpus

OBJECT = ("database_id long, database_name string, project string, schema_name string, object_name string, type string, "
          "type_desc string, references array<struct<server:string,database:string,schema:string,object:string>>")


def objects(spark, rows):
    return spark.createDataFrame(rows, OBJECT)


def test_long_chain_of_references(spark):
    rows = [(5, "D", None, "dbo", f"o{i:03}", "V", "VIEW", [(None, None, "dbo", f"o{i - 1:03}")] if i else []) for i in range(71)]
    target = spark.createDataFrame([("D", "dbo", "o000")], "database_name string, schema_name string, object_name string")
    found = catalog.transitive_dependencies(objects(spark, rows), target).collect()
    assert sorted(r.depth for r in found) == list(range(1, 71))


def test_numbering_of_many_rows(spark):
    df = spark.range(1_000_000).select((F.col("id") % 3).alias("key"), F.xxhash64("id").alias("place"), F.lit("x").alias("other"))
    got = number_within(df, "key", "place", partitions=16)
    want = F.row_number().over(Window.partitionBy("key").orderBy("place"))
    assert got.withColumn("want", want).where("ordinal <> want").count() == 0
    assert got.count() == 1_000_000


def test_hold_out_is_disjoint_and_complete(spark):
    labelled = spark.range(5003).select(F.concat(F.lit("f"), F.sha1(F.col("id").cast("string"))).alias("path"), F.lit("v").alias("content"))
    rest, held = classifier.holdout_split(labelled)
    assert held.count() == 1000 and rest.count() == 4003
    assert rest.join(held, "path").count() == 0


def test_one_root_per_database_and_place(spark):
    rows = [(5, "D", p, "dbo", f"o{i}", "V", "VIEW", []) for i, p in enumerate(["SalesSLN", None, "SalesSLN", "OtherSLN"])]
    got = [(r.database_name, r.root) for r in catalog.project_roots(objects(spark, rows)).collect()]
    assert sorted(got) == [("D", "Other_DB/OtherSLN"), ("D", "Sales_DB/SalesSLN"), ("D", "SharedCode/SharedCode")]


def test_references_with_odd_names(spark):
    names = ["Ord$20", "Orders", "Old Orders", "Order"]
    tables = objects(spark, [(5, "Sales", "SalesSLN", "dbo", n, "U", "USER_TABLE", []) for n in names])
    texts = {"a": "select 1 from [$(Sales)].dbo.Ord$20 x", "b": "select 1 from [$(sales)].[dbo].[Orders Old]",
             "c": "select 1 from [$(Sales)].[dbo].[Old Orders], [$(Sales)].dbo.orders", "d": "-- [$(Sales)].dbo.Orders"}
    root = "Sales_DB/SalesSLN"
    files = spark.createDataFrame([(f"{root}/SalesSLN.sqlproj", "<Project/>")] +
                                  [(f"{root}/dbo/Views/{k}.sql", v) for k, v in texts.items()], "path string, content string")
    got = {(r.table_name, r.path[-5]) for r in corpus.found_in_code(tables, files).collect()}
    assert got == {("Ord$20", "a"), ("Orders", "b"), ("Old Orders", "c"), ("Orders", "c")}


def test_folder_names_ignore_case(spark):
    paths = ["Sales_DB/SalesSLN/SalesSLN.sqlproj", "sales_db/salessln/dbo/Views/a.sql", "Sales_DB/SalesSLN/dbo/exclusionfolder/b.sql",
             "Sales_DB/SalesSLN/BIN/x/c.sql"]
    files = spark.createDataFrame([(p, "x") for p in paths], "path string, content string")
    assert [r.path for r in corpus.path_filter(files).collect()] == [paths[1]]


def test_very_long_numbers_are_flagged(spark):
    rows = spark.createDataFrame([("1" * 36,), ("9" * 38,), ("9" * 50,), ("12345",), ("-5",)], "t string")
    got = rows.select(implied_decimal("t").cast("string").alias("v"), bad_decimal("t").alias("bad")).collect()
    assert [(r.v, r.bad) for r in got] == [(None, True), (None, True), (None, True), ("12.345", False), ("-0.005", False)]
