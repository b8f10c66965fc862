"""Remove text that repeats an earlier document, by a distributed merge sort of suffixes.

A string of 50 bytes is compared through an anchor inside it: a 16-byte piece with the least hash
among the pieces of the string.  Equal strings have equal anchors, so sorting the suffixes that start at anchors,
each with the bytes before it, finds every repeated string with a seventeenth of all suffixes.

1. Runs of documents exchange the hashes of their anchors.  An anchor that no two documents share is done with.
2. Each run sorts its other suffixes, keeps one of each with the smallest doc_id, and sends them front-coded: as the
   length shared with the suffix before and the bytes that follow.
3. The receiver merges the sorted runs with a loser tree.  It knows how much each suffix shares with the last one merged, so
   it never compares known prefixes again.  For each 50-byte string around an anchor it finds the smallest doc_id,
   and sends that back.
4. Each run marks the strings that start in a document with a smaller doc_id, and cuts what they cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm.runs import Run, by_part, key_parts, packed, packed_keys, store_runs, unpacked, unpacked_keys
from spanlake.llm.stored import stored
from spanlake.sources.tables import read_table

LENGTH = 50                       # bytes of a repeated string
PIECE = 16                        # bytes of an anchor
REACH = LENGTH - PIECE            # bytes of a string before its anchor, at most
WIDTH = REACH + LENGTH            # bytes kept around an anchor
OUTSIDE = 0xFF                    # never part of UTF-8; stands for what is beyond the text
SLAB = 1 << 18
NEVER = np.iinfo(np.int64).max    # the doc_id of rows without one: later than all others


def _least(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def find_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and hash of every piece that has the least hash in some string of ``LENGTH`` bytes."""
    places, hashes = [], []
    width = REACH + 1
    for at in range(0, max(len(data) - LENGTH + 1, 0), SLAB):
        # The slab decides the pieces that begin in it; strings reach over both of its ends.
        begin = max(at - REACH, 0)
        part = data[begin:min(at + SLAB + REACH + PIECE - 1, len(data))]
        last = at + SLAB >= len(data) - LENGTH + 1
        part = data[begin:] if last else part
        n = len(part) - PIECE + 1
        x = np.zeros(n, dtype=np.uint64)
        for offset in range(0, PIECE, 8):
            x ^= np.ndarray((n,), dtype="<u8", buffer=part, offset=offset, strides=(1,))
            x *= np.uint64(0x9E3779B97F4A7C15)
            x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        rank = (x >> np.uint64(32)).astype(np.uint32)
        least = np.zeros(n + REACH, dtype=np.uint32)
        least[REACH:n] = _least(rank, width, np.minimum)
        chosen = np.flatnonzero(_least(least, width, np.maximum) == rank)
        chosen = chosen[(chosen + begin >= at) & (last | (chosen + begin < at + SLAB))]
        places.append(chosen + begin)
        hashes.append(x[chosen])
        if last:
            break
    if not places:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


class Anchors:
    """The anchors of a run: place, hash and document of each, ``keys`` (distinct hashes) and ``which`` of them each has."""

    def __init__(self, run: Run, parts: int):
        self.data = run.data.copy()
        self.data[run.starts[1:] - 1] = OUTSIDE
        self.place, hashes = find_anchors(self.data)
        self.text = np.searchsorted(run.starts, self.place, "right") - 1
        self.ids = np.where(run.known, run.ids, NEVER)
        keys, which = np.unique(hashes, return_inverse=True)
        order, self.at = by_part(keys, parts)
        self.keys = keys[order]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        self.which = back[which]

    def shared_here(self) -> np.ndarray:
        """For each key, whether two documents of this run have it."""
        ids = self.ids[self.text]
        low, high = np.full(len(self.keys), NEVER), np.full(len(self.keys), -NEVER)
        np.minimum.at(low, self.which, ids)
        np.maximum.at(high, self.which, ids)
        return low != high


class Suffixes:
    """The distinct suffixes of a run at anchors that documents share, sorted within each part.

    A suffix is ``LENGTH`` bytes from the anchor on, then the ``REACH`` bytes before it, last first.
    """

    def __init__(self, anchors: Anchors, shared: np.ndarray, parts: int):
        self.use = np.flatnonzero(shared[anchors.which])
        self.text = anchors.text[self.use]
        self.place = anchors.place[self.use]
        n = len(self.use)
        pad = np.full(LENGTH, OUTSIDE, dtype=np.uint8)
        data = np.concatenate([pad, anchors.data, pad])
        rows = np.empty((n, WIDTH), dtype=np.uint8)
        at = self.place + LENGTH
        for i in range(LENGTH):
            rows[:, i] = data[at + i]
            if i:
                rows[rows[:, i - 1] == OUTSIDE, i] = OUTSIDE
        for i in range(REACH):
            rows[:, LENGTH + i] = data[at - 1 - i]
            if i:
                rows[rows[:, LENGTH + i - 1] == OUTSIDE, LENGTH + i] = OUTSIDE
        part = (np.searchsorted(anchors.at, anchors.which[self.use], "right") - 1).astype(">u4")
        keyed = np.empty((n, WIDTH + 4), dtype=np.uint8)
        keyed[:, :4] = part.view(np.uint8).reshape(-1, 4)
        keyed[:, 4:] = rows
        distinct, self.which = np.unique(keyed.view(f"V{WIDTH + 4}").ravel(), return_inverse=True)
        table = distinct.view(np.uint8).reshape(-1, WIDTH + 4)
        self.rows = table[:, 4:]
        self.at = np.searchsorted(np.ascontiguousarray(table[:, :4]).view(">u4").ravel(), np.arange(parts + 1))
        self.first = np.full(len(distinct), NEVER)
        np.minimum.at(self.first, self.which, anchors.ids[self.text])


def front_coded(rows: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted rows as lengths shared with the row before, and all bytes that follow them."""
    shared = np.zeros(len(rows), dtype=np.uint8)
    if len(rows) > 1:
        differs = rows[1:] != rows[:-1]
        shared[1:] = differs.argmax(axis=1)
    rest = rows[np.arange(WIDTH) >= shared[:, None]]
    return shared.tobytes(), zstandard.compress(rest.tobytes(), 1)


def front_decoded(shared: bytes, rest: bytes) -> list[bytes]:
    out, at, last, data = [], 0, b"", zstandard.decompress(rest)
    for n in shared:
        last = last[:n] + data[at:at + WIDTH - n]
        at += WIDTH - n
        out.append(last)
    return out


def common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two equally long strings that share ``known`` bytes."""
    x = int.from_bytes(a[known:]) ^ int.from_bytes(b[known:])
    return len(a) - (x.bit_length() + 7) // 8


def merge(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs: yields (run, bytes shared with the suffix before) in order of the suffixes.

    ``runs`` has the suffixes of each run and the length that each shares with the one before it.  The tree holds the
    loser of each comparison with what it shares with the suffix that beat it.  Of two suffixes that share different
    lengths with the last one merged, the one that shares more comes first, and no byte is looked at.
    """
    count = len(runs)
    size = 1
    while size < count:
        size *= 2
    heads: list[bytes | None] = [r[1][0] if len(r[1]) else None for r in runs] + [None] * (size - count)
    at = [0] * count
    losers = [(-1, 0)] * size

    def play(a: int, shared_a: int, b: int, shared_b: int) -> tuple[int, int, int, int]:
        """Winner and loser, each with what it shares: the winner with the last merged, the loser with the winner."""
        x, y = heads[a], heads[b]
        if y is None or x is not None and shared_a > shared_b:
            return a, shared_a, b, shared_b
        if x is None or shared_b > shared_a:
            return b, shared_b, a, shared_a
        same = len(x) if x == y else common(x, y, shared_a)
        if same == len(x) or x[same] < y[same]:
            return a, shared_a, b, same
        return b, shared_b, a, same

    def build(node: int) -> tuple[int, int]:
        if node >= size:
            return node - size, 0
        a, b = build(2 * node), build(2 * node + 1)
        winner, shared, loser, lost = play(*a, *b)
        losers[node] = loser, lost
        return winner, shared

    winner, shared = build(1)
    while heads[winner] is not None:
        yield winner, shared
        lengths, suffixes = runs[winner]
        at[winner] += 1
        i = at[winner]
        heads[winner], shared = (suffixes[i], lengths[i]) if i < len(suffixes) else (None, 0)
        node = (winner + size) // 2
        while node:
            other, lost = losers[node]
            winner, shared, loser, lost = play(winner, shared, other, lost)
            losers[node] = loser, lost
            node //= 2


_STEP = 0x9E3779B97F4A7C15
_UP = np.array([pow(_STEP, i, 1 << 64) for i in range(WIDTH)], dtype=np.uint64)
_DOWN = np.array([pow(_STEP, -i, 1 << 64) for i in range(WIDTH)], dtype=np.uint64)
_BYTE = np.random.Generator(np.random.PCG64(50)).integers(1, 1 << 63, 256, dtype=np.uint64)


def first_owners(suffixes: list[bytes], starts_group: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each merged suffix, the smallest doc_id of each of the ``REACH`` + 1 strings around its anchor.

    Column i is for the string that begins i bytes before the anchor.  A suffix that is the only one with its anchor needs no comparison.
    """
    out = np.repeat(first[:, None], REACH + 1, axis=1)
    group = np.cumsum(starts_group) - 1
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    if not len(several):
        return out
    rows = np.frombuffer(b"".join(suffixes[i] for i in several), dtype=np.uint8).reshape(-1, WIDTH)
    line = np.concatenate([rows[:, :LENGTH - 1:-1], rows[:, :LENGTH]], axis=1)      # the text as it was written
    sums = np.zeros((len(line), WIDTH + 1), dtype=np.uint64)
    np.cumsum(_BYTE[line] * _UP, axis=1, out=sums[:, 1:])
    salt = group[several].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    owner = first[several]
    for before in range(REACH + 1):
        a = REACH - before
        string = (sums[:, a + LENGTH] - sums[:, a]) * _DOWN[a] ^ salt
        order = np.argsort(string)
        ordered = string[order]
        begin = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        least = np.minimum.reduceat(owner[order], begin)
        back = np.empty(len(order), dtype=np.int64)
        back[order] = np.repeat(least, np.diff(np.append(begin, len(order))))
        out[several, before] = back
    return out


def send_keys(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                run = Run(row)
                anchors = Anchors(run, parts)
                here, at = anchors.shared_here(), anchors.at
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(parts), pa.int32()), pa.array([run.number] * parts, pa.int64()),
                     pa.array([packed_keys(anchors.keys[a:b]) for a, b in zip(at, at[1:])], pa.binary()),
                     pa.array([np.packbits(here[a:b]).tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                    names=["part", "run", "keys", "here"])
    return send


def find_shared(table: pa.Table) -> pa.Table:
    """Which of the keys that each run sent are in several runs, or in several documents of one."""
    keys = [unpacked_keys(b) for b in table["keys"].to_pylist()]
    here = np.concatenate([np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=len(k))
                           for b, k in zip(table["here"].to_pylist(), keys)])
    distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
    shared = (np.bincount(where, weights=1 + here, minlength=len(distinct)) > 1)[where]
    at = np.cumsum([0, *map(len, keys)])
    return pa.table([table["part"], table["run"], pa.array([np.packbits(shared[a:b]).tobytes() for a, b in zip(at, at[1:])])],
                    names=["part", "run", "shared"])


def shared_keys(anchors: Anchors, parts: int, back: dict[int, dict]) -> np.ndarray:
    sizes = np.diff(anchors.at)
    return np.concatenate([np.unpackbits(np.frombuffer(back[p]["shared"], dtype=np.uint8), count=sizes[p])
                           for p in range(parts)]).astype(bool)


def send_suffixes(parts: int):
    def send(runs: pa.Table, shared: pa.Table) -> pa.Table:
        out = {"part": [], "run": [], "lengths": [], "rest": [], "first": []}
        back = {r["part"]: r for r in shared.to_pylist()}
        for row in runs.to_pylist():
            run = Run(row)
            anchors = Anchors(run, parts)
            suffixes = Suffixes(anchors, shared_keys(anchors, parts, back), parts)
            for part, (a, b) in enumerate(zip(suffixes.at, suffixes.at[1:])):
                if a < b:
                    lengths, rest = front_coded(suffixes.rows[a:b])
                    for name, value in zip(out, (part, run.number, lengths, rest, packed(suffixes.first[a:b]))):
                        out[name].append(value)
        kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))
    return send


def merge_suffixes(table: pa.Table) -> pa.Table:
    """The smallest doc_id of every string around the suffixes that each run sent."""
    lengths = table["lengths"].to_pylist()
    runs = [(n, front_decoded(n, r)) for n, r in zip(lengths, table["rest"].to_pylist())]
    where: list[list[int]] = [[] for _ in runs]
    merged: list[bytes] = []
    new_group: list[bool] = []
    for run, shared in merge(runs):
        if shared < WIDTH or not merged:
            merged.append(runs[run][1][len(where[run])])
            new_group.append(shared < PIECE)
        where[run].append(len(merged) - 1)
    owners = [unpacked(b, np.int64) for b in table["first"].to_pylist()]
    first = np.full(len(merged), NEVER)
    for places, own in zip(where, owners):
        np.minimum.at(first, places, own)
    found = first_owners(merged, np.array(new_group), first)
    back = [packed(np.diff(found[places], axis=1, prepend=0).ravel()) for places in where]
    return pa.table([table["part"], table["run"], pa.array(back, pa.binary())], names=["part", "run", "found"])


def repeated_bytes(run: Run, anchors: Anchors, suffixes: Suffixes, found: np.ndarray) -> np.ndarray:
    """Which bytes of the run lie in a string that starts in a document with a smaller doc_id."""
    starts = np.zeros(len(run.data) + 1, dtype=np.int8)
    own = anchors.ids[suffixes.text]
    begin, end = run.starts[suffixes.text], run.starts[suffixes.text + 1] - 1
    for before in range(REACH + 1):
        at = suffixes.place - before
        hit = (found[suffixes.which, before] < own) & (at >= begin) & (at + LENGTH <= end)
        starts[at[hit]] = 1
    total = np.cumsum(starts[:-1], dtype=np.int64)
    total[LENGTH:] -= total[:-LENGTH].copy()
    return total > 0


KEPT = "doc_id long, text_key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"


def text_key(text: bytes) -> int:
    """What Spark's xxhash64 gives for the text."""
    return int(np.array([xxhash.xxh64_intdigest(text, 42)], dtype=np.uint64).view(np.int64)[0])


def cut_run(parts: int, with_text: bool):
    def cut(runs: pa.Table, back: pa.Table) -> pa.Table:
        rows = []
        shared = {r["part"]: r for r in back.to_pylist() if r["shared"] is not None}
        merged = {r["part"]: r["found"] for r in back.to_pylist() if r["found"] is not None}
        for row in runs.to_pylist():
            run = Run(row)
            anchors = Anchors(run, parts)
            suffixes = Suffixes(anchors, shared_keys(anchors, parts, shared), parts)
            found = [np.cumsum(unpacked(merged[p], np.int64).reshape(-1, REACH + 1), axis=1) for p in sorted(merged)]
            gone = repeated_bytes(run, anchors, suffixes, np.concatenate(found)) if found else np.zeros(len(run.data), dtype=bool)
            for i, (a, b) in enumerate(zip(run.starts, run.starts[1:] - 1)):
                text, cut = run.data[a:b], gone[a:b]
                removed = int(cut.sum())
                kept = text[~cut].tobytes() if removed else text.tobytes()
                spans = int(cut[0]) + int(np.count_nonzero(cut[1:] & ~cut[:-1])) if removed else 0
                rows.append((int(run.ids[i]) if run.known[i] else None,
                             text_key(text.tobytes()) if with_text else None,
                             b - a, removed, spans, hashlib.sha256(kept).hexdigest(),
                             kept.decode("utf-8", "ignore") if with_text else None))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        names = [c.split()[0] for c in KEPT.split(", ")]
        return pa.table([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)
    return cut


def cut_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """What is left of every text of ``docs`` without the strings that documents with smaller doc_ids hold.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and, if asked for, the text kept.  A null text is empty.  Rows with the same
    doc_id count as one document; rows without one come after all others.
    """
    runs = store_runs(docs)
    parts = key_parts(runs)
    shared = stored(runs.mapInArrow(send_keys(parts), "part int, run long, keys binary, here binary")
                    .groupBy("part").applyInArrow(find_shared, "part int, run long, shared binary"))
    sent = runs.groupBy("run").cogroup(shared.groupBy("run")).applyInArrow(
        send_suffixes(parts), "part int, run long, lengths binary, rest binary, first binary")
    merged = sent.groupBy("part").applyInArrow(merge_suffixes, "part int, run long, found binary")
    back = (shared.withColumn("found", F.lit(None).cast("binary"))
            .unionByName(merged.withColumn("shared", F.lit(None).cast("binary"))))
    return runs.groupBy("run").cogroup(back.groupBy("run")).applyInArrow(cut_run(parts, with_text), KEPT)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut from the texts, in the same columns; texts of which nothing is left go.

    A character that a cut divides goes as a whole.
    """
    kept = (cut_repeats(docs, with_text=True).where("n_removed > 0")
            .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("kept").alias("_kept"))
            .dropDuplicates(["_id", "_key"]))
    key = F.xxhash64(docs["text"])
    joined = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]) & (key == kept["_key"]), "left")
    text = F.when(kept["_kept"].isNull(), docs["text"]).otherwise(kept["_kept"])
    return (joined.where(kept["_kept"].isNull() | (F.length(kept["_kept"]) > 0))
            .select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns]))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier documents."""
    return (cut_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))
