"""Link documents whose word shingles overlap, by an exact join in the metric space of Jaccard distances.

1. Candidate regions.  All shingles have one order, from the rarest in the corpus to the most frequent.  A set of n shingles
   shares at least ``percent`` of them with any set that it links with, so the two share one of the rarest few of each
   (its prefix).  Regions are the connected sets of documents with a common shingle in their prefixes; no link leaves a region.
2. Inside a region, distances to a pivot document cut the rest into rings.  By the triangle inequality,
   linked documents lie in the same ring or in neighbouring ones, so each ring is joined with copies of the documents of
   the ring before.  Rings are cut again with other pivots until they are small, then compared whole.

A region that is too large for a task is cut by its first pivot in Spark, and a ring that is still too large meets itself
block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from spanlake.llm.components import components
from spanlake.llm.runs import Run, by_part, key_parts, packed, packed_keys, store_runs, unpacked, unpacked_keys
from spanlake.llm.stored import stored
from spanlake.llm.words import grams, mix, per_text, sequence_hash, word_hashes
from spanlake.sources.tables import read_table

CELL = 3000           # documents compared in one task
SMALL = 48            # documents compared without another pivot
SHORTER = np.uint64(20)    # bits dropped where sets are only counted against each other
KEY_DROPS = np.uint64(16)  # bits dropped where shingles are counted; two that then look alike share a count, which does no harm


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``words`` words; sets are linked when 100 * intersection >= ``percent`` * union."""

    words: int = 5
    percent: int = 80

    def linked(self, common, a, b):
        return 100 * common >= self.percent * (a + b - common)

    def prefix(self, size):
        """How many of the first shingles of a set, in any common order, must hold one of each linked set's first."""
        return size + 1 - -(-self.percent * size // 100)


class Sets:
    """The distinct shingles of each text of a run, ascending; ``node`` is a hash of the whole set."""

    def __init__(self, run: Run, how: Likeness):
        hashes, first, _ = word_hashes(run.data)
        at = per_text(first, run.starts)
        found = grams(hashes, how.words)
        sets = []
        for a, b in zip(at.tolist(), at[1:].tolist()):
            if b - a >= how.words:
                sets.append(np.unique(found[a:b - how.words + 1]))
            else:
                sets.append(np.array([sequence_hash(hashes[a:b])] if b > a else [], dtype=np.uint64))
        self.sets = sets
        self.size = np.array([len(s) for s in sets], dtype=np.int64)
        self.shingles = np.concatenate(sets) if sets else np.empty(0, dtype=np.uint64)
        self.owner = np.repeat(np.arange(len(sets)), self.size)
        total = np.zeros(len(sets), dtype=np.uint64)
        np.add.at(total, self.owner, mix(self.shingles ^ np.uint64(0xA5A5A5A5)))
        self.node = mix(total + self.size.astype(np.uint64)).view(np.int64)
        _, first = np.unique(self.node, return_index=True)
        self.leads = np.zeros(len(sets), dtype=bool)
        self.leads[first] = True
        self.leads &= self.size > 0


class Keys:
    """Distinct shingles of a run's different texts, by part of the key space, and where each text's shingles are among them."""

    def __init__(self, sets: Sets, parts: int):
        use = sets.leads[sets.owner]
        self.text, self.shingles = sets.owner[use], sets.shingles[use]
        keys, which, count = np.unique(self.shingles >> KEY_DROPS, return_inverse=True, return_counts=True)
        order, self.at = by_part(keys, parts)
        self.keys, self.count = keys[order], count[order].astype(np.uint32)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        self.which = back[which]


def send_keys(how: Likeness, parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                run = Run(row)
                own = Keys(Sets(run, how), parts)
                spans = list(zip(own.at, own.at[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(parts), pa.int32()), pa.array([run.number] * parts, pa.int64()),
                     pa.array([packed_keys(own.keys[a:b]) for a, b in spans], pa.binary()),
                     pa.array([packed(own.count[a:b]) for a, b in spans], pa.binary())],
                    names=["part", "run", "keys", "counts"])
    return send


def add_counts(table: pa.Table) -> pa.Table:
    """For the keys that each run sent, their number of texts in all runs."""
    keys = [unpacked_keys(b) for b in table["keys"].to_pylist()]
    counts = np.concatenate([unpacked(b, np.uint32) for b in table["counts"].to_pylist()])
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(where, weights=counts, minlength=len(distinct)).astype(np.uint64)[where]
    at = np.cumsum([0, *map(len, keys)])
    return pa.table([table["part"], table["run"], pa.array([packed(total[a:b]) for a, b in zip(at, at[1:])], pa.binary())],
                    names=["part", "run", "counts"])


def shared_prefixes(own: Keys, count: np.ndarray, sets: Sets, how: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle), by text, of each shingle in the prefix of its text that other texts have too."""
    single = count == 1
    room = how.prefix(sets.size) - np.bincount(own.text[single], minlength=len(sets.size))
    use = ~single & (room[own.text] > 0)
    text, shingles, count = own.text[use], own.shingles[use], count[use]
    order = np.lexsort((shingles, count, text))
    text, shingles = text[order], shingles[order]
    kept = np.arange(len(text)) - np.searchsorted(text, text) < room[text]
    return text[kept], shingles[kept]


NODES = "doc_id long, size long, node long, prefix array<long>, shingles binary"


def list_nodes(how: Likeness, parts: int):
    """Every document with its node; the first of each node in a run also has its shared prefix and its shingles."""
    def work(runs: pa.Table, counts: pa.Table) -> pa.Table:
        back = {r["part"]: r["counts"] for r in counts.to_pylist()}
        out = []
        for row in runs.to_pylist():
            run = Run(row)
            sets = Sets(run, how)
            own = Keys(sets, parts)
            count = np.concatenate([unpacked(back[p], np.uint64) for p in range(parts)])[own.which]
            text, prefix = shared_prefixes(own, count, sets, how)
            at = np.searchsorted(text, np.arange(len(run.ids) + 1))
            sent, prefix = np.diff(at) > 0, prefix.view(np.int64)
            out.append(pa.table([
                run.id_column(), pa.array(sets.size), pa.array(sets.node),
                pa.array([prefix[a:b] if s else None for a, b, s in zip(at, at[1:], sent)], pa.list_(pa.int64())),
                pa.array([packed_keys(np.unique(x >> SHORTER)) if s else None for x, s in zip(sets.sets, sent)], pa.binary())],
                names=[c.split()[0] for c in NODES.split(", ")]))
        return pa.concat_tables(out)
    return work


def linked_groups(sets: list[np.ndarray], how: Likeness) -> np.ndarray:
    """For each set, the number of a set that stands for all those linked with it, directly or through others."""
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    size = np.array([len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.concatenate([[0], np.cumsum(size)])
    held = np.zeros(int(shingle.max(initial=0)) + 1, dtype=bool)
    reach = 1 - how.percent / 100 + 1e-9

    def distances(pivot: int, members: np.ndarray, elements: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Distance of each member from the pivot; links those that are near enough."""
        mine = shingle[ends[pivot]:ends[pivot + 1]]
        held[mine] = True
        common = np.bincount(owner[held[elements]], minlength=len(members))
        held[mine] = False
        for i in members[how.linked(common, size[pivot], size[members])].tolist():
            parent[root(i)] = root(pivot)
        return 1 - common / (size[pivot] + size[members] - common)

    def listed(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (np.concatenate([shingle[ends[i]:ends[i + 1]] for i in members.tolist()]),
                np.repeat(np.arange(len(members)), size[members]))

    waiting = [np.arange(len(sets))]
    while waiting:
        members = waiting.pop()
        if len({root(i) for i in members.tolist()}) < 2:
            continue
        elements, owner = listed(members)
        if len(members) > SMALL:
            away = distances(int(members[len(members) // 2]), members, elements, owner)
            ring = np.floor(away / reach).astype(int)
            cells = [members[(ring == r) | (ring == r - 1)] for r in np.unique(ring) if r or not (ring == 1).any()]
            if max(map(len, cells)) < 0.8 * len(members):
                waiting += cells
                continue
        for k in range(len(members) - 1):
            if k % SMALL == 0 and len({root(i) for i in members.tolist()}) < 2:
                break
            begin = int(np.searchsorted(owner, k + 1))
            distances(int(members[k]), members[k + 1:], elements[begin:], owner[begin:] - k - 1)
    return np.array([root(i) for i in range(len(sets))])


def join_cell(how: Likeness):
    """Each node of a cell with the smallest of its group, so that the order in which rows arrive doesn't matter."""
    def join(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        groups = linked_groups([unpacked_keys(b) for b in table["shingles"].to_pylist()], how)
        lowest = nodes.copy()
        np.minimum.at(lowest, groups, nodes)
        return pa.table([pa.array(nodes), pa.array(lowest[groups])], names=["a", "b"])
    return join


@F.arrow_udf(DoubleType())
def distance(a: pa.Array, b: pa.Array) -> pa.Array:
    """Jaccard distance of two packed sets."""
    out = []
    for x, y in zip(a.to_pylist(), b.to_pylist()):
        x, y = unpacked_keys(x), unpacked_keys(y)
        common = len(np.intersect1d(x, y, assume_unique=True))
        out.append(1 - common / (len(x) + len(y) - common))
    return pa.array(out, pa.float64())


def cells(members: DataFrame, how: Likeness, cell: int = CELL) -> DataFrame:
    """``members`` (region, node, shingles) with the cells that each is joined in; large regions are cut by rings, then by blocks."""
    sizes = members.groupBy("region").agg(F.count("*").alias("held"), F.min("node").alias("pivot"))
    large = stored(sizes.where(F.col("held") > cell))
    small = members.join(large, "region", "left_anti").select(F.col("region").alias("cell"), F.lit("").alias("part"), "node", "shingles")
    pivots = (members.join(large.select("region", F.col("pivot").alias("node")), ["region", "node"])
              .select("region", F.col("shingles").alias("centre")))
    reach = 1 - how.percent / 100 + 1e-9
    ring = F.floor(distance("shingles", "centre") / reach)
    ringed = stored(members.join(pivots, "region").select("region", "node", "shingles", ring.alias("ring")))
    placed = ringed.withColumn("ring", F.explode(F.array("ring", F.col("ring") + 1)))
    blocks = placed.groupBy("region", "ring").agg(F.ceil(F.count("*") * 2 / F.lit(cell)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cut = (placed.join(blocks, ["region", "ring"]).select("*", own.alias("own")).select("*", other.alias("other"))
           .select(F.col("region").alias("cell"), F.concat_ws("/", "ring", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
                   "node", "shingles"))
    return small.unionByName(cut)


def near_copies(docs: DataFrame, how: Likeness = Likeness()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links lead to) for every row of ``docs``.

    A text with fewer words than a shingle is one shingle; one without words is linked with nothing.
    Rows without a doc_id are linked like others but give no component its name.
    """
    runs = store_runs(docs)
    parts = key_parts(runs)
    counts = (runs.mapInArrow(send_keys(how, parts), "part int, run long, keys binary, counts binary")
              .groupBy("part").applyInArrow(add_counts, "part int, run long, counts binary"))
    nodes = stored(runs.groupBy("run").cogroup(counts.groupBy("run")).applyInArrow(list_nodes(how, parts), NODES))
    prefixes = nodes.where("prefix is not null").select("node", F.explode("prefix").alias("shingle")).distinct()
    lowest = prefixes.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    regions = components(prefixes.join(lowest, "shingle").where("node <> low")
                         .select(F.col("node").alias("a"), F.col("low").alias("b")).distinct())
    members = stored(nodes.where("shingles is not null").select("node", "shingles").dropDuplicates(["node"])
                     .join(regions, "node").select(F.col("label").alias("region"), "node", "shingles"))
    links = cells(members, how).groupBy("cell", "part").applyInArrow(join_cell(how), "a long, b long").where("a <> b")
    labels = components(links)
    named = nodes.select("doc_id", "size", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    first = named.where("size > 0").groupBy("label").agg(F.min("doc_id").alias("first"))
    return (named.join(first, "label", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("doc_id")).alias("component_id")))


def one_of_each(docs: DataFrame, how: Likeness = Likeness()) -> DataFrame:
    """The rows of ``docs`` without those whose text is linked to that of an earlier row, in the same columns.

    Rows go by doc_id, then by a hash of the text.  Rows without doc_id stay, and so do texts without words.  Rows that repeat both
    a doc_id and its text are one.
    """
    key = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    keyed = docs.select(key.alias("key"), F.col("doc_id").cast("long").alias("id"), "text")
    groups = near_copies(keyed.select(F.col("key").alias("doc_id"), "text"), how).select(F.col("doc_id").alias("key"), F.col("component_id").alias("group"))
    placed = stored(groups.distinct().join(keyed.where("id is not null").select("key", "id").distinct(), "key"))
    first = placed.groupBy("group").agg(F.min(F.struct("id", "key")).alias("first"))
    copies = placed.join(first, "group").where(F.col("key") != F.col("first.key")).select(F.col("key").alias("_copy"))
    kept = docs.join(copies, key == copies["_copy"], "left_anti")
    apart = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    names = [f"_{i}" for i in range(len(docs.columns))]
    return (kept.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(docs.columns, names)], key.alias("key"), apart.alias("apart"))
            .dropDuplicates(["key", "apart"]).select(*[F.col(n).alias(c) for c, n in zip(docs.columns, names)]))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies in the documents table: four-word shingles that overlap by 85 percent."""
    return near_copies(read_table(spark, folder, "documents"), Likeness(4, 85))
