"""Runs: documents stored in groups of bounded size, and the exchange of sorted keys between them.

Some operators must know, for very many small keys of each document, what the whole corpus holds.  A task
cuts the documents that it reads into runs.  Each run sends its distinct keys once, sorted and packed, to the parts
of the key space; each part sends back one value per key, in the order received.  So a frequent key costs
one entry per run, not one per occurrence, and no row per key passes through Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spanlake.llm.stored import shuffle_partitions, stored_by
from spanlake.llm.words import joined

RUN_BYTES = 12 << 20
RUN_SCHEMA = "run long, doc_ids binary, known binary, sizes binary, data binary"


def packed(values: np.ndarray) -> bytes:
    """Numbers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(blob: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys, as differences."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(blob: bytes) -> np.ndarray:
    return np.cumsum(unpacked(blob, np.uint64), dtype=np.uint64)


def _run(number: int, ids: pa.Array, texts: pa.Array) -> tuple:
    data, starts = joined(texts)
    known = np.array([v.is_valid for v in ids], dtype=np.uint8)
    return (TaskContext.get().partitionId() << 32 | number, packed(ids.fill_null(0).to_numpy(zero_copy_only=False)),
            packed(known), packed(np.diff(starts)), zstandard.compress(data.tobytes(), 3))


def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of about ``RUN_BYTES`` of text; a longer document is a run of its own."""
    number, ids, texts, size = 0, [], [], 0

    def batch() -> pa.RecordBatch:
        row = _run(number, pa.concat_arrays(ids), pa.concat_arrays(texts))
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=["run", "doc_ids", "known", "sizes", "data"])

    for b in batches:
        own, text = b.column(0).cast(pa.int64()), b.column(1).cast(pa.large_binary())
        ends = np.cumsum([len(v.as_buffer() or b"") if v.is_valid else 0 for v in text])
        at = 0
        while at < len(own):
            before = ends[at - 1] if at else 0
            stop = max(int(np.searchsorted(ends, before + RUN_BYTES - size, "right")), at + (size == 0))
            if stop > at:
                ids.append(own[at:stop])
                texts.append(text[at:stop])
                size += int(ends[stop - 1] - before)
            at = stop
            if at < len(own):
                yield batch()
                number, ids, texts, size = number + 1, [], [], 0
    if ids:
        yield batch()


def store_runs(docs: DataFrame) -> DataFrame:
    """The doc_id and text of ``docs`` as stored runs, dealt out by run."""
    runs = docs.select("doc_id", "text").mapInArrow(cut_runs, RUN_SCHEMA)
    return stored_by(runs, "run", max(shuffle_partitions(docs.sparkSession), 4 * docs.rdd.getNumPartitions()))


def key_parts(runs: DataFrame) -> int:
    """Parts of the key space: two per run, so that a part gathers no more than a run's worth of keys."""
    return max(shuffle_partitions(runs.sparkSession), 2 * runs.count())


class Run:
    """One stored run: ``ids`` (None for null), ``data`` (texts, a line feed after each) and ``starts`` of texts."""

    def __init__(self, row: dict):
        self.number = row["run"]
        ids, known = unpacked(row["doc_ids"], np.int64), unpacked(row["known"], np.uint8)
        self.ids, self.known = ids, known.astype(bool)
        self.starts = np.concatenate([[0], np.cumsum(unpacked(row["sizes"], np.int64))])
        self.data = np.frombuffer(zstandard.decompress(row["data"]), dtype=np.uint8)

    def id_column(self) -> pa.Array:
        return pa.array(self.ids, mask=~self.known)


def by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ascending ``keys`` by part, ascending within each, and where each part begins (one more at the end)."""
    part = (keys >> np.uint64(20)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1).astype(np.uint64))
