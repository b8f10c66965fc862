"""Operators against plain versions that try every pair or every window, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from spanlake.llm import decontaminate, near_copies, neighbours, repeats

WORDS = [f"{a}{b}{i}" for i, a in enumerate("bcdfgklmnprst") for b in ("a", "é", "io", "U", "-e")]


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Own texts, exact copies, copies with a few other words, chains of copies, and passages that several texts hold."""
    rng = random.Random(11)
    passages = [rng.choices(WORDS, k=n) for n in (12, 30, 60)]
    out: list[list[str]] = []
    for i in range(240):
        kind = rng.random()
        if kind < 0.45 and out:
            words = list(rng.choice(out[-12:]))
            for _ in range(rng.choice([0, 1, 1, 2, 3, 5])):
                if words:
                    words[rng.randrange(len(words))] = rng.choice(WORDS)
        else:
            words = rng.choices(WORDS, k=rng.choice([0, 1, 3, 4, 5, 20, 90, 150]))
            if kind > 0.75:
                at = rng.randrange(len(words) + 1)
                words[at:at] = rng.choice(passages)
        out.append(words)
    ids = rng.sample(range(1000), len(out))
    return {i: rng.choice([" ", "  ", "\n"]).join(w) for i, w in zip(ids, out)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.mark.parametrize("words, percent", [(5, 80), (4, 85), (1, 50)])
def test_near_copies(docs, texts, words, percent):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    assert links
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, near_copies.Likeness(words, percent)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_repeated_strings(docs, texts):
    want, seen = {}, set()
    for i in sorted(texts):
        data = texts[i].encode()
        windows = [data[k:k + 50] for k in range(len(data) - 49)]
        cut = np.zeros(len(data), dtype=bool)
        for k, w in enumerate(windows):
            if w in seen:
                cut[k:k + 50] = True
        seen.update(windows)
        runs = int(np.sum(cut & ~np.append(False, cut[:-1])))
        want[i] = (len(data), int(cut.sum()), runs, hashlib.sha256(bytes(b for b, c in zip(data, cut) if not c)).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.cut_repeats(docs).collect()}
    assert got == want


def test_benchmark_windows(spark, docs, texts):
    def words(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    rng, items = random.Random(5), {}
    for item in range(60):
        w = words(texts[rng.choice(list(texts))])
        at = rng.randrange(len(w) + 1)
        items[item] = "! ".join(w[at:at + rng.choice([2, 9, 10, 14])] + rng.choices(WORDS, k=rng.choice([0, 0, 3])))
    want = {}
    for i, text in texts.items():
        own = words(text)
        hit, found = set(), set()
        for item, said in items.items():
            w = words(said)
            for window in [w[k:k + 10] for k in range(max(1, len(w) - 9))] if w else []:
                for k in range(len(own) - len(window) + 1):
                    if own[k:k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        found.add(str(item))
        want[i] = (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in decontaminate.contamination(docs, table).collect()}
    assert got == want


def test_neighbours_found(spark):
    x = np.random.default_rng(4).standard_normal((2500, 32))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = 0
    for q in range(0, len(x), 50):
        near = x @ x[q]
        near[q] = -2
        found += len({r.vec_id for r in got if r.query_id == q} & set(np.argsort(-near)[:5].tolist()))
    assert len(got) == 250 and found >= 225


def test_neighbours_in_dense_and_sparse_regions(spark):
    # Nine tenths of the vectors lie in tight clusters, the others anywhere.
    rng = np.random.default_rng(7)
    centres = rng.standard_normal((45, 24))
    x = np.concatenate([np.repeat(centres, 60, axis=0) + 0.05 * rng.standard_normal((2700, 24)), rng.standard_normal((300, 24))])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).collect()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for region in (range(0, 2700, 20), range(2700, 3000, 20)):
        like = x[region] @ x.T
        like[np.arange(len(region)), region] = -2
        true = {(q, i) for q, row in zip(region, np.argsort(-like, axis=1)[:, :5]) for i in row.tolist()}
        assert len(true & {(r.query_id, r.vec_id) for r in got}) >= 0.9 * len(true)


def test_neighbours_over_several_graphs(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 700)
    monkeypatch.setattr(neighbours, "ASKING", 60)
    x = np.random.default_rng(9).standard_normal((2500, 32))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    spark.sparkContext.setJobGroup("several-graphs", "neighbours over several graphs")
    try:
        got = {(r.query_id, r.vec_id) for r in neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    like = x[::20] @ x.T
    like[np.arange(125), np.arange(0, 2500, 20)] = -2
    true = {(20 * q, i) for q, row in enumerate(np.argsort(-like, axis=1)[:, :5]) for i in row.tolist()}
    assert len(got) == 625 and len(true & got) >= 0.9 * len(true)
    # The driver keeps something of every job, so their number must not grow with the table.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("several-graphs")) < 60
