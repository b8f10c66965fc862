"""Merkle manifest of a dataset: one root digest for all rows, and for each row the digests that prove it.

Rows of a tree are ranked, and every node carries the interval of leaf ranks that it covers.  Nodes are dealt out in
buckets: the node that covers ``WIDTH`` leaves (then ``WIDTH`` squared, and so on) contains all nodes of its bucket, so one shuffle
builds several levels.  On the way down, rows join the bucket whose interval contains theirs; in it, a node's
parent is the node above that contains its interval, and what the parent covers beyond it is its sibling.

A node is the SHA-256 of its children's digests as lowercase hex text, left to right.  Two neighbours have one parent; a last node
without a neighbour has its own.  The root of a single row is its leaf.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from spanlake.llm.stored import shuffle_partitions, stored
from spanlake.sources.tables import read_table

LEVELS = 12              # levels that one shuffle builds
WIDTH = 1 << LEVELS
PROVEN = StructType([StructField("subroot", StringType()), StructField("root", StringType()), StructField("proof", ArrayType(
    StructType([StructField("left", StringType()), StructField("right", StringType())])))])
NODE = "tree string, low long, high long, step long, leaves long, digest string"


def digest(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def levels(low: np.ndarray, high: np.ndarray, digests: list[str], step: int, leaves: int) -> list[tuple]:
    """The nodes of one bucket, level by level, each level as (low, high, digests).

    The lowest nodes cover up to ``step`` leaves each, of a tree with ``leaves`` in all.  The highest level is one node.
    """
    out = [(low, high, digests)]
    top = step * WIDTH
    while step < min(leaves, top):
        step *= 2
        first = np.flatnonzero(low % step == 0)
        last = np.append(first[1:], len(low)) - 1
        digests = [digest(*digests[a:b + 1]) for a, b in zip(first.tolist(), last.tolist())]
        low, high = low[first], high[last]
        out.append((low, high, digests))
    return out


def proofs(nodes: list[tuple]) -> list[list[dict]]:
    """For every lowest node of a bucket: per level the sibling's digest on its left and on its right, "" for none."""
    low, high, _ = nodes[0]
    out: list[list[dict]] = [[] for _ in low]
    at = np.arange(len(low))
    for (low, high, digests), (above_low, above_high, _) in zip(nodes, nodes[1:]):
        parent = np.searchsorted(above_low, low, side="right") - 1
        # The parent's interval less the node's own is the sibling's; it is empty for a last node alone.
        left = np.where(low > above_low[parent], np.searchsorted(low, above_low[parent]), -1)
        right = np.where(high < above_high[parent], np.searchsorted(low, high), -1)
        step = [{"left": digests[a] if a >= 0 else "", "right": digests[b] if b >= 0 else ""}
                for a, b in zip(left.tolist(), right.tolist())]
        for row, node in enumerate(at.tolist()):
            out[row].append(step[node])
        at = parent[at]
    return out


def _bucket(table: pa.Table) -> tuple[pa.Table, list[tuple]]:
    table = table.sort_by("low")
    step, leaves = table["step"][0].as_py(), table["leaves"][0].as_py()
    return table, levels(table["low"].to_numpy(), table["high"].to_numpy(), table["digest"].to_pylist(), step, leaves)


def _top(table: pa.Table) -> pa.Table:
    """The one node that contains a bucket."""
    table, nodes = _bucket(table)
    low, high, digests = nodes[-1]
    return pa.table({"tree": table["tree"][:1], "low": low, "high": high, "step": [table["step"][0].as_py() * WIDTH],
                     "leaves": table["leaves"][:1], "digest": digests})


def _prove(below: pa.Table, above: pa.Table) -> pa.Table:
    """Nodes of a bucket with their proofs up to the root: within the bucket, then as the node that contains it."""
    below, nodes = _bucket(below)
    top = nodes[-1][2][0]
    held = above.select(["subroot", "root", "proof"]).to_pylist() or [{"subroot": top, "root": top, "proof": []}]
    whole = [own + held[0]["proof"] for own in proofs(nodes)]
    for name in ("subroot", "root"):
        below = below.append_column(name, pa.array([held[0][name]] * len(below), pa.string()))
    return below.append_column("proof", pa.array(whole, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))))


def _in_bucket() -> Column:
    return F.floor(F.col("low") / (F.col("step") * WIDTH)).alias("bucket")


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``low`` (0-based rank by ``order`` within ``tree``), ``high``, ``step`` and ``leaves`` (rows of the tree).

    Rows are sorted across ranges of about equal size, so a large tree is spread over many tasks.  Each range counts its own rows, and
    the counts of the ranges before it give its first rank.
    """
    spark = rows.sparkSession
    ranges = stored(rows.repartitionByRange(shuffle_partitions(spark), "tree", *order).withColumn("_range", F.spark_partition_id()))
    counts = ranges.groupBy("tree", "_range").agg(F.count("*").alias("_rows"))
    whole = Window.partitionBy("tree")
    offsets = counts.select("tree", "_range", (F.sum("_rows").over(whole.orderBy("_range")) - F.col("_rows")).alias("_before"),
                            F.sum("_rows").over(whole).alias("leaves"))
    place = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order)) - 1
    return (ranges.withColumn("_place", place).join(offsets, ["tree", "_range"])
            .withColumn("low", F.col("_before") + F.col("_place")).withColumn("high", F.col("low") + 1)
            .withColumn("step", F.lit(1).cast("long")).drop("_range", "_place", "_before"))


def built(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` (as ``ranked`` gives them, with digest), the nodes above each shuffle's levels, and at last one node per tree."""
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    out, width = [leaves], 1
    while len(out) == 1 or width < largest:
        nodes = out[-1].select("tree", "low", "high", "step", "leaves", "digest")
        out.append(stored(nodes.groupBy("tree", _in_bucket()).applyInArrow(_top, NODE)))
        width *= WIDTH
    return out


def proven(nodes: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves, ``nodes[0]``, with subroot, root and proof; ``above`` has these for the nodes over the last of ``nodes``, if any."""
    for below in reversed(nodes):
        # The number of a bucket is that of the node which contains it, one step up.
        containing = above.groupBy("tree", F.floor(F.col("low") / F.col("step")).alias("bucket"))
        above = (below.groupBy("tree", _in_bucket()).cogroup(containing)
                 .applyInArrow(_prove, StructType(below.schema.fields + PROVEN.fields)))
    return above


def manifest(rows: DataFrame, tree: Column, order: list[str], leaf: Column) -> DataFrame:
    """``rows`` with leaf, subroot, root and proof (from the leaf to the root of all trees).

    Rows with the same value of ``tree`` make a tree, in ascending ``order``, nulls first; equal ones go by their leaf.  The roots
    of the trees, ordered by that value as UTF-8 bytes, null first, are the leaves of the tree above.  Columns of ``rows`` with
    these four names are replaced.  No rows give no rows.
    """
    added = ["leaf", "subroot", "root", "proof"]
    named = F.concat(F.when(tree.isNull(), "0").otherwise("1"), F.coalesce(tree.cast("string"), F.lit("")))
    keys = [f"_by{i}" for i in range(len(order))]
    leaves = rows.select(named.alias("tree"), leaf.alias("digest"), *[rows[c].alias(k) for c, k in zip(order, keys)],
                         F.struct(F.lit(0).alias("_"), *[rows[c] for c in rows.columns if c not in added]).alias("_row"))
    *nodes, tops = built(ranked(leaves, [*keys, "digest"]))
    forest = ranked(tops.select(F.lit("").alias("tree"), F.col("tree").alias("_name"), "digest"), ["_name"])
    none = rows.sparkSession.createDataFrame([], StructType(forest.schema.fields + PROVEN.fields))
    upper = proven(built(forest)[:-1], none)
    # A tree's own root is a leaf of the forest; its node covers all ranks of the tree.
    upper = upper.select(F.col("_name").alias("tree"), F.lit(0).alias("low"), F.lit(1).alias("step"), F.col("digest").alias("subroot"), "root", "proof")
    return proven(nodes, upper).select(*[F.col("_row")[c].alias(c) for c in rows.columns if c not in added],
                                       F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to along ``proof``; it is the manifest's root only if the leaf is the one that was proven."""
    return F.aggregate(proof, leaf, lambda at, beside: F.sha2(F.concat(beside["left"], at, beside["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """One digest of all siblings on the way up."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def field_digest(*values: Column) -> Column:
    """Digest of a row's values: "-" for null, else the length in bytes, a colon and the value as text."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of the documents table with a tree per language, checked against a copy with altered rows.

    In the copy, n_chars is one too large wherever 7 divides the checksum of the doc_id.  ``verified`` tells whether the copy's row still leads to the root.
    """
    docs = read_table(spark, folder, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    received = field_digest(*[altered if c == "n_chars" else F.col(c) for c in fields])
    rows = docs.select("doc_id", "lang", field_digest(*[F.col(c) for c in fields]).alias("original"), received.alias("received"))
    found = manifest(rows, F.col("lang"), ["doc_id"], F.col("original"))
    found = found.withColumn("folded_root", folded(F.col("received"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
