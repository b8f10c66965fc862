"""Score texts with a smoothed two-word language model of the corpus, held as a weighted backoff automaton.

Every word that the training texts hold is a state, with an arc for each word seen after it.  A failure arc leads from each
state to the root, whose arcs are the single words.  A text is read once from left to right: the state
is the last word, an arc for the next word adds its log-probability, and where there is none the failure
arc adds its weight before the root's arc does.

With c for counts, the arc u->w weighs log10 (c(uw) + K P(w)) / (c(u) + K), the failure arc log10 K / (c(u) + K) and the root's
arc log10 P(w).  P leaves unseen words the share that words seen once have in training.

The automaton grows with the corpus.  It is never gathered: each run of documents fetches the counts of just
the states and arcs that its own texts can reach.
"""

from __future__ import annotations

import binascii
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.llm.runs import (Run, by_part, key_parts, packed, packed_keys, store_runs, unpacked, unpacked_keys)
from spanlake.llm.stored import stored
from spanlake.llm.words import mix, per_text, word_hashes
from spanlake.sources.tables import read_table

END = np.uint64(1)          # ends every text
START = np.uint64(2)        # the state before the first word
BACKOFF = 4.0               # K
FOLDS, HELD_OUT = 7, 2


def is_held_out(doc_ids: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Documents never learnt from, by the crc32 of their id as text; a null id is learnt from."""
    return np.array([k and binascii.crc32(str(i).encode()) % FOLDS == HELD_OUT for i, k in zip(doc_ids.tolist(), known)], dtype=bool)


class Tokens:
    """The tokens of a run: words and an END for each text, with the state before each."""

    def __init__(self, run: Run):
        hashes, first, _ = word_hashes(run.data)
        at = per_text(first, run.starts)
        self.count = np.diff(at) + 1
        self.stops = np.cumsum(self.count)
        self.word = np.empty(len(hashes) + len(self.count), dtype=np.uint64)
        ends = np.zeros(len(self.word), dtype=bool)
        ends[self.stops - 1] = True
        self.word[ends], self.word[~ends] = END, hashes
        self.state = np.concatenate([[START], self.word[:-1]])
        self.state[np.concatenate([[0], self.stops[:-1]])] = START
        self.arc = mix(self.state * np.uint64(0x9E3779B97F4A7C15) ^ self.word)
        self.held_out = is_held_out(run.ids, run.known)
        self.learnt = np.repeat(~self.held_out, self.count)


def counted(keys: np.ndarray, learnt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, where each of ``keys`` stands among them, and how often each is learnt from."""
    distinct, where = np.unique(keys, return_inverse=True)
    return distinct, where, np.bincount(where[learnt], minlength=len(distinct)).astype(np.uint32)


SENT = "part int, run long, words binary, word_counts binary, arcs binary, arc_counts binary"
RETURNED = "part int, run long, words binary, arcs binary, tokens long, kinds long, once long"


def send_counts(parts: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                run = Run(row)
                tokens = Tokens(run)
                columns = []
                for keys in (tokens.word, tokens.arc):
                    distinct, _, counts = counted(keys, tokens.learnt)
                    order, at = by_part(distinct, parts)
                    distinct, counts = distinct[order], counts[order]
                    columns += [pa.array([packed_keys(distinct[a:b]) for a, b in zip(at, at[1:])], pa.binary()),
                                pa.array([packed(counts[a:b]) for a, b in zip(at, at[1:])], pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([run.number] * parts), *columns],
                                                 names=["part", "run", "words", "word_counts", "arcs", "arc_counts"])
    return send


def add_counts(table: pa.Table) -> pa.Table:
    """The counts of one part of the keys over all runs, sent back to each run; one more row has the part's sums."""
    out = {"part": table["part"].to_pylist(), "run": table["run"].to_pylist()}
    for name, sent in (("words", "word_counts"), ("arcs", "arc_counts")):
        keys = [unpacked_keys(b) for b in table[name].to_pylist()]
        counts = np.concatenate([unpacked(b, np.uint32) for b in table[sent].to_pylist()])
        distinct, where = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(where, weights=counts, minlength=len(distinct)).astype(np.uint32)
        at = np.cumsum([0, *map(len, keys)])
        out[name] = [packed(total[where[a:b]]) for a, b in zip(at, at[1:])] + [None]
        if name == "words":
            sums = int(total.sum(dtype=np.int64)), int((total > 0).sum()), int((total == 1).sum())
    rows = len(out["run"])
    out["part"].append(out["part"][0])
    out["run"].append(None)
    for name, value in zip(("tokens", "kinds", "once"), sums):
        out[name] = [None] * rows + [value]
    kinds = (pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    return pa.table([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))


SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_run(parts: int, total: int, kinds: int, once: int):
    unseen = min(0.5, (once + 1) / (total + 2))

    def score(runs: pa.Table, counts: pa.Table) -> pa.Table:
        out = []
        back = {r["part"]: r for r in counts.to_pylist()}
        for row in runs.to_pylist():
            run = Run(row)
            tokens = Tokens(run)
            found = {}
            for name, keys in (("words", tokens.word), ("arcs", tokens.arc)):
                distinct, where = np.unique(keys, return_inverse=True)
                order, _ = by_part(distinct, parts)
                values = np.empty(len(distinct))
                values[order] = np.concatenate([unpacked(back[p][name], np.uint32) for p in range(parts)])
                found[name] = values[where]
                if name == "words":
                    ended = values[np.searchsorted(distinct, END)]
            word, arc = found["words"], found["arcs"]
            state = np.where(tokens.state == START, ended, np.concatenate([[0], word[:-1]]))
            root = np.where(word > 0, (1 - unseen) * word / max(total, 1), unseen)
            # An arc that is there counts more than 0; without one, what is left is the failure arc and the root's.
            steps = np.log10((arc + BACKOFF * root) / (state + BACKOFF))
            base = np.log10((word + 1) / (total + kinds + 1))
            begin = tokens.stops - tokens.count
            n = len(run.ids)
            out.append(pa.table([run.id_column(), pa.array(tokens.held_out), pa.array(tokens.count),
                                 pa.array(np.add.reduceat((word > 0).astype(np.int64), begin)), pa.array(np.full(n, total)),
                                 pa.array(np.add.reduceat(base, begin)), pa.array(np.add.reduceat(steps, begin))],
                                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
        return pa.concat_tables(out) if out else EMPTY
    return score


EMPTY = pa.table({"doc_id": pa.array([], pa.int64()), "held_out": pa.array([], pa.bool_()), "n_tokens": pa.array([], pa.int64()),
                  "n_known": pa.array([], pa.int64()), "train_tokens": pa.array([], pa.int64()),
                  "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text of ``docs``, and that of single words with one added to each count.

    A null or empty text is its END alone.  Every row is scored, rows with a repeated doc_id each by its text.
    """
    runs = store_runs(docs)
    parts = key_parts(runs)
    sent = runs.mapInArrow(send_counts(parts), SENT)
    back = stored(sent.groupBy("part").applyInArrow(add_counts, RETURNED))
    sums = back.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "kinds", "once")]).first()
    counts = back.where("run is not null").select("run", "part", "words", "arcs")
    return runs.groupBy("run").cogroup(counts.groupBy("run")).applyInArrow(score_run(parts, *sums), SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of the documents table, learnt from all but its held-out documents."""
    return score_texts(read_table(spark, folder, "documents"))
