from __future__ import annotations

import os

from pyspark.sql import functions as F

from spanlake.plans import catalog, network
from spanlake.sources.tables import read_table


def test_members_per_network(spark, data_root):
    spans = read_table(spark, os.path.join(data_root, "sf0.1"), "coverage_spans")
    got = {r.network: (r.members, r.spans) for r in network.approx_members_per_network(spans).collect()}
    s = spans.filter((F.upper(F.trim("category")) == "M") & (F.upper(F.trim("eligible")) == "Y")).select(
        "member_id", network.network_of("product_id", "plan_id").alias("network")).filter("network is not null")
    exact = {r.network: (r.m, r.n) for r in s.groupBy("network").agg(
        F.countDistinct("member_id").alias("m"), F.count("*").alias("n")).collect()}
    assert got
    assert got == exact


def test_distinct_referrers(spark, data_root):
    objs = read_table(spark, os.path.join(data_root, "sf0.1"), "db_objects")
    got = {r.referenced_object: (r.referrers, r.edges) for r in catalog.approx_distinct_referrers(objs).collect()}
    e = catalog.dependency_edges(objs).withColumn("referenced_object", F.lower("referenced_object"))
    exact = {r.referenced_object: (r.m, r.n) for r in e.groupBy("referenced_object").agg(
        F.countDistinct("referencing_database", "referencing_schema", "referencing_object").alias("m"),
        F.count("*").alias("n")).collect()}
    assert got == exact
