"""Score the quality of texts with a sparse ensemble of rules.

A random forest over text statistics gives candidate rules: each path from a root to a
node is a conjunction of thresholds.  A lasso logistic regression over the rules keeps a few of them with a
weight each, and the kept rules become one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from spanlake.llm.stored import stored
from spanlake.llm.words import joined, per_text, word_hashes
from spanlake.sources.tables import read_table

STATISTICS = ("bytes", "words", "word_length", "distinct", "repeated", "capitals", "digits", "marks", "stops",
              "bars", "lines", "short_words", "top_pair")
PIECE = 1 << 20          # bytes of text whose words are looked at together
TRAINING_ROWS = 20_000
TREES, DEPTH = 12, 3
ACCEPT = 0.3

# Kinds of bytes: 0 other, 1 small letter or part of a longer character, 2 capital, 3 digit, 4 mark, 5 stop or comma, 6 bar, 7 line feed.
_KIND = np.zeros(256, dtype=np.int64)
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 4
_KIND[[ord("."), ord(",")]] = 5
_KIND[ord("|")] = 6
_KIND[10] = 7


def statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """The statistics of each text; a null or empty text has zeros."""
    data, starts = joined(texts)
    n = len(starts) - 1
    size = np.diff(starts) - 1
    kinds = np.zeros((n, 8))
    for i in range(n):
        kinds[i] = np.bincount(_KIND[data[starts[i]:starts[i + 1] - 1]], minlength=8)
    hashes, first, last = word_hashes(data)
    at = per_text(first, starts)
    count = np.diff(at)
    owner = np.repeat(np.arange(n), count)

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=values, minlength=n)

    own = hashes ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, where = np.unique(own, return_index=True)
    same = np.zeros(len(own))
    same[1:] = own[1:] == own[:-1]
    letters = np.maximum(kinds[:, 1] + kinds[:, 2], 1)
    words, chars = np.maximum(count, 1), np.maximum(size, 1)
    run = np.zeros(len(own))
    run[2:] = own[2:] == own[:-2]
    return {
        "bytes": size.astype(float), "words": count.astype(float), "word_length": total(last - first) / words,
        "distinct": np.bincount(owner[where], minlength=n) / words, "repeated": total(same) / words,
        "capitals": kinds[:, 2] / letters, "digits": kinds[:, 3] / chars, "marks": kinds[:, 4] / chars,
        "stops": kinds[:, 5] / words, "bars": kinds[:, 6] / words, "lines": kinds[:, 7] / words,
        "short_words": total(last - first <= 3) / words, "top_pair": total(run) / words,
    }


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """``STATISTICS`` of a text, as an array in that order.

    Word positions and hashes take many times the memory of the texts, so they are held for a piece of the batch at a time.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = (np.flatnonzero(np.diff(ends // PIECE)) + 1).tolist()
    found = [statistics(texts[a:b]) for a, b in zip([0, *cuts], [*cuts, len(texts)])]
    table = np.vstack([np.column_stack([f[name] for name in STATISTICS]) for f in found])
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS), table.ravel())


@dataclass(frozen=True)
class Rule:
    """Holds where every (statistic, above, threshold) holds."""

    terms: tuple[tuple[int, bool, float], ...]

    def column(self, stats: Column) -> Column:
        out = F.lit(True)
        for i, above, threshold in self.terms:
            out = out & (stats[i] > threshold if above else stats[i] <= threshold)
        return out


@dataclass(frozen=True)
class QualityModel:
    """Weighted rules; ``score`` is a Spark expression over a column of statistics."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, stats: Column) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(stats), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(node, terms: tuple = ()) -> list[Rule]:
    """A rule for every node below ``node``."""
    rules = [Rule(terms)] if terms else []
    if node.getClass().getSimpleName() == "InternalNode":
        split = node.split()
        for above, child in ((False, node.leftChild()), (True, node.rightChild())):
            rules += tree_rules(child, (*terms, (split.featureIndex(), above, split.threshold())))
    return rules


def fit(rows: DataFrame, limit: int = TRAINING_ROWS, penalty: float = 0.001, seed: int = 0) -> QualityModel:
    """Learn from ``rows`` (doc_id, stats, label 0 or 1).

    At most ``limit`` labelled rows are used, chosen by a hash of doc_id.  With one kind of label, or none, the model is constant.
    """
    sample = stored(rows.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "label").limit(limit)
                    .select(array_to_vector("stats").alias("features"), "stats", F.col("label").cast("double").alias("label")))
    count, good = sample.agg(F.count("*"), F.sum("label")).first()
    if not count or good in (0, count):
        share = (good + 1) / (count + 2) if count else 0.5
        return QualityModel(float(np.log(share / (1 - share))), ())
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, seed=seed,
                                    featureSubsetStrategy="0.6").fit(sample)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in tree_rules(tree._call_java("rootNode"))))
    fired = sample.select("label", array_to_vector(F.array(*[r.column(F.col("stats")).cast("double") for r in rules]))
                          .alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(fired)
    weights = lasso.coefficients.toArray()
    return QualityModel(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """A fixed fifth of the documents, never learnt from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    The score looks at nothing but the text; an empty or null text is scored by its zero statistics.  Where a
    document has several labels, the lowest counts; null labels are left out.
    """
    rows = stored(docs.select("doc_id", text_statistics("text").alias("stats")))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    model = fit(rows.where(~held_out(F.col("doc_id"))).join(known, "doc_id"), limit)
    score = model.score(F.col("stats"))
    return rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                       (score >= ACCEPT).cast("int").alias("predicted"))


def accepted(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> DataFrame:
    """The rows of ``docs`` whose text the classifier doesn't reject, with the same columns."""
    rows = docs.select("doc_id", text_statistics("text").alias("stats"))
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    model = fit(rows.where(~held_out(F.col("doc_id"))).join(known, "doc_id"), limit)
    return docs.where(model.score(text_statistics("text")) >= ACCEPT)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels table."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
