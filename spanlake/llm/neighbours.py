"""Approximate nearest neighbours: neighbour graphs built by NN-descent, searched greedily.

The vectors are dealt at random into shards of bounded size, each with a graph of its own, and every search visits all shards.
So the number of Spark jobs is the same for any table, and a shard is a small copy of the whole.

NN-descent improves a rough graph by one rule: a neighbour of a neighbour is likely a neighbour.  A search begins
at the likest of a layer that holds every eighth node, and follows the neighbours of the best found, until none of these is new.  Every node and every
search ends for itself, so sparse regions get more rounds than dense ones.

Equal vectors are one node of the graph, so that a vector with very many copies has one place in it; results name the copies
with the smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from spanlake.llm.stored import stored
from spanlake.sources.tables import read_table

SHARD = 20_000         # nodes of one graph
ASKING = 20_000        # searches that one task makes in a graph
DEGREE = 20            # neighbours kept for each node
TOGETHER = 20          # of the nodes that name a node as neighbour, as many count as its neighbours too
NEARBY = 500           # nodes compared at once for the rough graph
ORDERS = 4             # orders of the nodes that the rough graph comes from
SETTLED = 2            # a node looks for no more neighbours once so few of its own are new
BEAM = 160             # nodes that a search keeps
FRONT = 8              # nodes that a search follows at once
LAYER = 8              # every so many-th node of a graph is in the layer where searches begin
SPARE = 5              # nodes kept beyond those asked for, as graphs hold rounded vectors

NOTHING = -4           # likeness of a place without a node
GRAPH = "shard int, nodes binary, directions binary, near binary"


def directions(vectors: pa.Array) -> np.ndarray:
    """Vectors stored as bytes, as rows of a matrix."""
    return np.frombuffer(b"".join(vectors.to_pylist()), dtype=np.float32).reshape(len(vectors), -1)


@F.arrow_udf(BinaryType())
def direction(vectors: pa.Array) -> pa.Array:
    """A vector with length one, as the bytes of its 32-bit components."""
    out = []
    for v in vectors.to_pylist():
        x = np.array(v, dtype=np.float64)
        x /= np.abs(x).max()
        out.append((x / np.sqrt(x @ x)).astype(np.float32).tobytes())
    return pa.array(out, pa.binary())


@F.arrow_udf(DoubleType())
def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    """Cosine of the original vectors in double precision."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        x, y = np.array(x, dtype=np.float64), np.array(y, dtype=np.float64)
        out.append(float(x @ y / (np.sqrt(x @ x) * np.sqrt(y @ y))))
    return pa.array(out, pa.float64())


def usable(vectors: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    bad = F.exists(vectors, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vectors, lambda x: x != 0), F.lit(False))


def codes(x: np.ndarray, seed: int) -> np.ndarray:
    """A number for each vector: on which side of random planes it lies, so that near numbers mean like directions."""
    planes = np.random.default_rng(seed).standard_normal((x.shape[1], 24), dtype=np.float32)
    return (x @ planes > 0) @ (1 << np.arange(24, dtype=np.int64))


def best(values: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` largest values of each row."""
    count = min(count, values.shape[1])
    return np.argpartition(-values, count - 1, axis=1)[:, :count]


def best_distinct(ids: np.ndarray, like: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``count`` likest ids of each row, and their likeness; of equal ids the first counts, the others are at ``NOTHING``."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, like = np.take_along_axis(ids, order, 1), np.take_along_axis(like, order, 1)
    like[:, 1:][ids[:, 1:] == ids[:, :-1]] = NOTHING
    at = best(like, count)
    return np.take_along_axis(order, at, 1), np.take_along_axis(like, at, 1)


def likeness(x: np.ndarray, ids: np.ndarray, aims: np.ndarray) -> np.ndarray:
    return (x[ids] @ aims[:, :, None])[:, :, 0]


def both_ways(near: np.ndarray, like: np.ndarray) -> np.ndarray:
    """The neighbours of each node, and up to ``TOGETHER`` of the nodes that name it; free places hold the node itself.

    The least like of these come first: they lead out of tight clusters, whose nodes know each other anyway.
    """
    host, node = near.ravel(), np.repeat(np.arange(len(near)), near.shape[1])
    order = np.lexsort((like.ravel(), host))
    host, node = host[order], node[order]
    rank = np.arange(len(host)) - np.searchsorted(host, host)
    naming = np.repeat(np.arange(len(near))[:, None], TOGETHER, axis=1)
    kept = rank < TOGETHER
    naming[host[kept], rank[kept]] = node[kept]
    return np.concatenate([near, naming], axis=1)


def neighbour_graph(x: np.ndarray) -> np.ndarray:
    """NN-descent over the rows of ``x``: the numbers of each row's neighbours, both ways."""
    n = len(x)
    near, like = np.repeat(np.arange(n)[:, None], DEGREE, axis=1), np.full((n, DEGREE), NOTHING, dtype=np.float32)

    def offer(nodes: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> np.ndarray:
        """Keep the likest of old and offered neighbours; how many of them are new."""
        sims[ids == nodes[:, None]] = NOTHING
        ids, sims = np.concatenate([near[nodes], ids], axis=1), np.concatenate([like[nodes], sims], axis=1)
        at, like[nodes] = best_distinct(ids, sims, DEGREE)
        near[nodes] = np.take_along_axis(ids, at, 1)
        return np.sum((at >= DEGREE) & (like[nodes] > NOTHING), axis=1)

    for seed in range(ORDERS):
        order = np.argsort(codes(x, seed), kind="stable")
        for begin in range(0, n, NEARBY):
            begin = max(0, min(begin, n - NEARBY))
            own = order[begin:begin + NEARBY]
            sims = x[own] @ x[own].T
            at = best(sims, DEGREE + 1)
            offer(own, own[at], np.take_along_axis(sims, at, 1))
    going = np.arange(n)
    while len(going):
        around = both_ways(near, like)
        new = []
        for begin in range(0, len(going), 100):
            nodes = going[begin:begin + 100]
            ids = near[around[nodes]].reshape(len(nodes), -1)
            new.append(offer(nodes, ids, likeness(x, ids, x[nodes])))
        going = going[np.concatenate(new) > SETTLED]
    return both_ways(near, like)


def build_graph(table: pa.Table) -> pa.Table:
    """The graph of one shard, packed into one row."""
    table = table.sort_by("node")
    x = directions(table["direction"].combine_chunks())
    return pa.table([table["shard"][:1], pa.array([table["node"].to_numpy().tobytes()], pa.binary()), pa.array([x.tobytes()], pa.binary()),
                     pa.array([neighbour_graph(x).astype(np.int32).tobytes()], pa.binary())], names=["shard", "nodes", "directions", "near"])


def follow(x: np.ndarray, near: np.ndarray, aims: np.ndarray, own: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy searches for ``aims``: the nodes that each keeps, and their likeness.  ``own`` is the place of an aim that is a node itself, or -1."""
    like = aims @ x[::LAYER].T
    at = best(like, beam)
    ids, like = at * LAYER, np.take_along_axis(like, at, 1)
    free = max(0, beam - ids.shape[1])
    ids, like = np.pad(ids, ((0, 0), (0, free))), np.pad(like, ((0, 0), (0, free)), constant_values=NOTHING)
    ids, like = np.column_stack([own, ids]), np.column_stack([np.where(own < 0, NOTHING, 1), like]).astype(np.float32)
    at, like = best_distinct(ids, like, beam)
    ids = np.take_along_axis(ids, at, 1)
    seen = like == NOTHING
    going = np.arange(len(aims))
    while len(going):
        ahead = best(np.where(seen[going], NOTHING, like[going]), FRONT)
        fresh = ~np.take_along_axis(seen[going], ahead, 1).all(axis=1)
        going, ahead = going[fresh], ahead[fresh]
        seen[going[:, None], ahead] = True
        found = near[ids[going[:, None], ahead]].reshape(len(going), ahead.shape[1] * near.shape[1])
        both = np.concatenate([ids[going], found], axis=1)
        sims = np.concatenate([like[going], likeness(x, found, aims[going])], axis=1)
        done = np.concatenate([seen[going], np.zeros(found.shape, dtype=bool)], axis=1)
        at, like[going] = best_distinct(both, sims, ids.shape[1])
        ids[going], seen[going] = np.take_along_axis(both, at, 1), np.take_along_axis(done, at, 1) | (like[going] == NOTHING)
    return ids, like


def search_graph(count: int):
    def search(graph: pa.Table, asking: pa.Table) -> pa.Table:
        """The ``count`` likest nodes that each search finds in one shard."""
        out = [pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float32())], names=["origin", "node", "like"])]
        if len(graph) and len(asking):
            row = graph.to_pylist()[0]
            nodes = np.frombuffer(row["nodes"], dtype=np.int64)
            x = np.frombuffer(row["directions"], dtype=np.float32).reshape(len(nodes), -1)
            near = np.frombuffer(row["near"], dtype=np.int32).reshape(len(nodes), -1)
            origins, aims = asking["origin"].to_numpy(), directions(asking["direction"].combine_chunks())
            place = np.minimum(np.searchsorted(nodes, origins), len(nodes) - 1)
            own = np.where(nodes[place] == origins, place, -1)
            for begin in range(0, len(aims), 100):
                part = slice(begin, begin + 100)
                ids, like = follow(x, near, aims[part], own[part], max(BEAM, 2 * count))
                at, like = best_distinct(ids, like, count)
                row, column = np.nonzero(like > NOTHING)
                out.append(pa.table([pa.array(origins[begin + row]), pa.array(nodes[ids[row, at[row, column]]]), pa.array(like[row, column], pa.float32())],
                                    names=["origin", "node", "like"]))
        return pa.concat_tables(out)
    return search


def search(nodes: DataFrame, count: int) -> DataFrame:
    """The ``count`` likest of ``nodes`` (node, direction, asks) found for each that asks: origin, node."""
    sizes = nodes.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    shards, blocks = max(1, -(-sizes["all"] // SHARD)), max(1, -(-sizes["asking"] // ASKING))

    def dealt(of: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(of)).cast("int")

    def each(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    graphs = stored(nodes.select(dealt(shards, 1).alias("shard"), "node", "direction").repartition(2 * shards, "shard")
                    .groupBy("shard").applyInArrow(build_graph, GRAPH))
    asking = nodes.where("asks").select(F.col("node").alias("origin"), "direction", dealt(blocks, 2).alias("block")).select("*", each(shards).alias("shard"))
    tasks = 2 * shards * blocks
    found = (graphs.select("*", each(blocks).alias("block")).repartition(tasks, "shard", "block").groupBy("shard", "block")
             .cogroup(asking.repartition(tasks, "shard", "block").groupBy("shard", "block"))
             .applyInArrow(search_graph(count), "origin long, node long, like float"))
    order = Window.partitionBy("origin").orderBy(F.desc("like"), "node")
    return found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= count).select("origin", "node")


def nearest(vectors: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``count`` nearest other rows found for each query row of ``vectors``.

    Nearest is the largest cosine, ties go to the smaller vec_id.  Rows whose vector is null, zero, not finite, or of another length than
    most, and rows without vec_id, take no part.  Rows that repeat a vec_id and its vector are one row.
    """
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", "embedding", is_query.alias("asks"))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = stored(rows.where(F.size("embedding") == length["n"]).distinct())
    nodes_of = rows.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.max("asks").alias("asks"))
    nodes = stored(nodes_of.select("node", "asks", "embedding", direction("embedding").alias("direction")))
    copies = (rows.withColumn("_n", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id")))
              .where(F.col("_n") <= count + 1).join(nodes.select("node", "embedding"), "embedding").select("node", "vec_id"))
    found = search(nodes.select("node", "direction", "asks"), count + 1 + SPARE)
    origin = nodes.select(F.col("node").alias("origin"), F.col("embedding").alias("aim"))
    scored = (found.join(origin, "origin").join(nodes.select("node", "embedding"), "node")
              .select("origin", "node", cosine("aim", "embedding").alias("score")))
    order = Window.partitionBy("origin").orderBy(F.desc("score"), "vec_id")
    short = (scored.join(copies, "node").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= count + 1)
             .select("origin", "vec_id", "score"))
    asking = rows.where("asks").join(nodes.select("node", "embedding"), "embedding").select(F.col("vec_id").alias("query_id"), F.col("node").alias("origin"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (asking.join(short, "origin").where("vec_id <> query_id").withColumn("rank", rank).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows for every fiftieth row of the embeddings table."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
