"""Roots and proofs against a tree built plainly, on rows made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from spanlake.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_trees_of_many_sizes(spark):
    # One tree needs more rows than one bucket holds.
    sizes = {None: 1, "": 2, "a": 3, "é": 7, "b": 8, "big": manifest.WIDTH + 5}
    rows = spark.createDataFrame([(k, i, "x", 1) for k, n in sizes.items() for i in range(n)], "k string, i long, digest string, low int")
    leaf = F.sha2(F.concat_ws(":", "k", "i"), 256)
    found = manifest.manifest(rows, F.col("k"), ["i"], leaf)
    assert found.columns == [*rows.columns, "leaf", "subroot", "root", "proof"]
    found = found.withColumn("same", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "other", manifest.folded(F.sha2("leaf", 256), F.col("proof")))
    got = found.select("k", "i", "leaf", "subroot", "root", "same", "other", F.size("proof").alias("n")).collect()
    roots = {k: plain_root([digest(*([f"{k}:{i}"] if k is not None else [str(i)])) for i in range(n)]) for k, n in sizes.items()}
    root = plain_root([roots[k] for k in sorted(sizes, key=lambda k: (k is not None, (k or "").encode()))])
    assert len(got) == sum(sizes.values()) and {(r.k, r.subroot) for r in got} == set(roots.items())
    assert {r.root for r in got} == {root} == {r.same for r in got} and root not in {r.other for r in got}
    assert {r.n for r in got if r.k is None} == {3} and {r.n for r in got if r.k == "big"} == {16}


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (None, "b"), (2, None)], "i long, k string")
    found = manifest.manifest(rows, F.col("k"), ["i"], manifest.field_digest(F.col("i"), F.col("k")))
    got = found.withColumn("same", manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).collect()
    assert len(got) == 5 and all(r.same for r in got) and {r.leaf for r in got if r.i is None and r.k is None} == {digest("--")}
    assert {r.leaf for r in got if r.i == 1} == {digest("1:11:a")}
    assert manifest.manifest(rows.limit(0), F.col("k"), ["i"], F.lit("x")).count() == 0
