"""Find benchmark passages inside documents: an exact, prefix-filtered set join in Spark expressions.

A benchmark item is cut into windows of ten words (a shorter item is one window).  A window lies in a
document only if all its shingles do, so looking for one of them is enough: the one that the documents hold
least often.  Where that shingle stands in a document, its place in the window fixes where
the window would begin; bounds rule out windows that would leave the document, and the rest are compared
word by word.

Windows go to the documents in blocks of bounded size, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.llm.stored import stored
from spanlake.sources.tables import read_table

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 10
SHINGLE = 3
BLOCK_ROWS = 100_000     # broadcast at a time; a window takes about 200 bytes


def item_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z as a-z; none for null."""
    small = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.array_remove(F.split(small, BETWEEN_WORDS), "")


def shingled(rows: DataFrame, words: str, size: int) -> DataFrame:
    """``rows`` once for each run of ``size`` words in the array ``words``, with its place and its hash (shingle).

    Shorter arrays end in the explode: Spark would move a filter on them below the column's own expression and split each text again.
    """
    last = F.size(words) - size
    places = rows.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("place"))
    return places.select("*", F.xxhash64(*[F.get(words, F.col("place") + k) for k in range(size)]).alias("shingle"))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """item_id and each of its windows (arrays of words)."""
    words = items.select("item_id", item_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (words.select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("window")).distinct())


def in_blocks(rows: DataFrame, order: str, block_rows: int = BLOCK_ROWS) -> Iterator[DataFrame]:
    """``rows`` in parts of about ``block_rows`` at most, dealt by a hash of ``order``, each marked for broadcast."""
    parts = -(-rows.count() * 5 // (block_rows * 4)) or 1
    for part in range(parts):
        yield F.broadcast(rows.where(F.pmod(F.xxhash64(order), F.lit(parts)) == part) if parts > 1 else rows)


def document_shingles(docs: DataFrame, size: int) -> DataFrame:
    """One row for each place and shingle of each document, with the document's words."""
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), item_words(F.col("text")).alias("words"))
    return shingled(words, "words", size)


def rarest_shingles(docs: DataFrame, windows: DataFrame, size: int, block_rows: int) -> DataFrame:
    """``windows`` with the shingle to look for and its place in the window."""
    each = shingled(windows.select("window_id", "window"), "window", size).withColumnRenamed("place", "offset")
    sought = stored(each.select("shingle").distinct())
    found = [document_shingles(docs, size).select("shingle").join(block, "shingle", "left_semi").groupBy("shingle").count()
             for block in in_blocks(sought, "shingle", block_rows)]
    counts = reduce(DataFrame.unionByName, found)
    ranked = each.join(counts, "shingle")      # a shingle that no document holds rules its window out
    complete = ranked.groupBy("window_id").agg(F.count("*").alias("held"),
                                               F.min(F.struct("count", "offset", "shingle")).alias("rarest"))
    return (windows.join(complete, "window_id").where(F.col("held") == F.size("window") - size + 1)
            .select("window_id", "window", "rarest.offset", "rarest.shingle"))


def occurrences(docs: DataFrame, windows: DataFrame, size: int = SHINGLE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every place where a window (window_id, window) lies in a document: doc_id, text_key, start, length, window_id."""
    out = []
    for length in sorted(r.n for r in windows.select(F.least(F.size("window"), F.lit(size)).alias("n")).distinct().collect()):
        own = windows.where(F.least(F.size("window"), F.lit(size)) == length)
        sought = stored(rarest_shingles(docs, own, length, block_rows))
        for block in in_blocks(sought, "window_id", block_rows):
            start, long = F.col("place") - F.col("offset"), F.size("window")
            hits = (document_shingles(docs, length).join(block, "shingle")
                    .where((start >= 0) & (start + long <= F.size("words")))
                    .where(F.slice("words", F.greatest(start, F.lit(0)) + 1, long) == F.col("window")))
            out.append(hits.select("doc_id", "text_key", start.alias("start"), long.alias("length"), "window_id"))
    if not out:
        return docs.sparkSession.createDataFrame([], "doc_id long, text_key long, start int, length int, window_id long")
    return reduce(DataFrame.unionByName, out)


def covered(spans: Column) -> Column:
    """How many places the spans (start, length), in order of start, cover together."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(spans, zero, lambda a, s: F.struct(
        F.greatest(a["end"], s["start"] + s["length"]).alias("end"),
        (a["total"] + F.greatest(s["start"] + s["length"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("total")))["total"]


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    A word is hit if it lies in any occurrence of any window.  Null and empty texts have no words, and such items no
    windows.  Rows with one doc_id and different texts are judged each by its text.
    """
    pairs = stored(item_windows(items, window).withColumn("window_id", F.xxhash64("window")))
    windows = pairs.select("window_id", "window").distinct()
    hits = stored(occurrences(docs, windows, block_rows=block_rows))
    key = ["doc_id", "text_key"]
    spans = hits.groupBy(*key).agg(covered(F.sort_array(F.collect_set(F.struct("start", "length")))).alias("n_hit"))
    names = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    found = (hits.select(*key, "window_id").distinct().join(pairs.select("window_id", "item_id"), "window_id")
             .groupBy(*key).agg(names.alias("items")))
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), "")).cast("long").alias("n_words"))
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "items")
    both = (spans.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
            .select("_id", "_key", "n_hit", "items"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return (sizes.join(both, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items_found, ",").cast("binary"), 256).alias("items_sha256"),
                    (n_hit > 0).alias("contaminated")))


def clean_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with the same columns."""
    windows = stored(item_windows(items, window).select("window").distinct().withColumn("window_id", F.xxhash64("window")))
    hit = stored(occurrences(docs, windows).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    same = docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_key"])
    return docs.join(hit, same, "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of the documents table."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
