"""Mix documents of several, possibly overlapping, sources towards a target weight per source.

Documents are summed by membership pattern (the set of sources that a document belongs
to).  A min-cost flow routes the words of each pattern to the quotas of its sources.  The
n-th use of a word costs more than the one before, so nothing is repeated while unused
words could do.  Each pattern's flow is then turned into documents in a seeded order.

Only one number per pattern and source reaches the driver.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from spanlake.llm.stored import stored
from spanlake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
REPEATS = 3
SLICES = 1 << 14


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Mapping[Hashable, int], weights: Mapping[Hashable, float], repeats: int = REPEATS) -> dict:
    """Share the sum of ``sizes`` by weight; no source gets over ``repeats`` times its size, the excess is shared again."""
    left, open_, out = float(sum(sizes.values())), set(sizes), {}
    while open_:
        total = sum(weights[s] for s in open_)
        share = {s: left * weights[s] / total for s in open_}
        full = [s for s in open_ if share[s] > repeats * sizes[s]]
        if not full:
            return out | share
        for s in full:
            out[s] = float(repeats * sizes[s])
            left -= out[s]
            open_.remove(s)
    return out


def route(capacity: Mapping[tuple, int], quota: Mapping[Hashable, int], repeats: int = REPEATS) -> dict[tuple, int]:
    """Words to take from each membership pattern, at the least cost of repetition.

    The n-th use of any pattern costs the same, and more than the use before.  Cheapest paths
    are therefore those through patterns with words left at the current use; a path may move
    words that another source has taken, if that source can be served elsewhere.
    """
    patterns_of = defaultdict(list)
    for pattern in capacity:
        for source in pattern:
            patterns_of[source].append(pattern)
    free, need = dict.fromkeys(capacity, 0), dict(quota)
    flow: dict[tuple, dict] = {p: defaultdict(int) for p in capacity}

    def cheapest_path(start):
        """Where unused words are, who takes them, the moves that free them for ``start``, and how many can move."""
        came, queue = {start: None}, deque([start])
        while queue:
            source = taker = queue.popleft()
            for pattern in patterns_of[source]:
                if free[pattern] > 0:
                    moves, amount = [], free[pattern]
                    while came[source]:
                        through, before = came[source]
                        moves.append((through, source, before))
                        amount, source = min(amount, flow[through][source]), before
                    return pattern, taker, moves, amount
                for other, words in flow[pattern].items():
                    if words > 0 and other not in came:
                        came[other] = (pattern, source)
                        queue.append(other)
        return None

    for _ in range(repeats):
        for pattern, words in capacity.items():
            free[pattern] += words
        for source in need:
            while need[source] > 0 and (path := cheapest_path(source)):
                pattern, taker, moves, amount = path
                amount = min(amount, need[source])
                free[pattern] -= amount
                flow[pattern][taker] += amount
                for through, loses, gains in moves:
                    flow[through][loses] -= amount
                    flow[through][gains] += amount
                need[source] -= amount
    return {p: sum(f.values()) for p, f in flow.items()}


def take(sized: DataFrame, amounts: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``taken``: whole documents, in seeded order, until each ``pattern`` has given its ``amount`` of words.

    ``sized`` has doc_id, text_key, size, pattern; ``amounts`` has pattern, rounds (times that every document is
    taken) and rest (words still wanted from one more pass); its other columns are kept.  The document at the end of the rest
    is taken if that comes nearer.  Order within a pattern goes by hash slices: their sums decide where the rest
    ends, and only the documents of that one slice are put in a running sum.
    """
    order = F.xxhash64(F.lit(seed), F.coalesce("doc_id", "text_key"))
    rows = sized.withColumn("_slice", F.pmod(order, F.lit(SLICES)))
    slices = rows.groupBy("pattern", "_slice").agg(F.sum("size").alias("_words"))
    before = F.sum("_words").over(Window.partitionBy("pattern").orderBy("_slice")) - F.col("_words")
    slices = (slices.withColumn("_before", before).join(amounts, "pattern")
              .withColumn("_left", F.col("rest") - F.col("_before")).drop("rest", "_before"))
    rows = rows.join(slices, ["pattern", "_slice"])
    inner = (F.col("_left") > 0) & (F.col("_left") < F.col("_words"))
    running = F.sum("size").over(Window.partitionBy("pattern", "_slice").orderBy(order, "doc_id", "text_key")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    whole = rows.where(~inner).withColumn("_more", (F.col("_left") > 0).cast("long"))
    cut = rows.where(inner).withColumn("_more", (running - F.col("size") / 2 <= F.col("_left")).cast("long"))
    return (whole.unionByName(cut).withColumn("taken", F.col("size") * (F.col("rounds") + F.col("_more")))
            .drop("_slice", "_left", "_words", "_more", "rounds"))


def mix_sources(docs: DataFrame, sources: Column, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS,
                seed: int = 0) -> DataFrame:
    """How many words the mix takes from each document.

    ``sources`` is the array of sources a document belongs to; a null in it is a source of its own.
    Sources weigh ``weights`` in turn, in code-point order, null last.  Returns doc_id, text_key (a hash of the text), size (words),
    pattern, source_size and target (arrays along pattern) and taken.  Rows without words, and rows
    without any source, take 0 words.  Every row is judged for itself, also one with a repeated doc_id or none.
    """
    spark = docs.sparkSession
    key = F.xxhash64("text")
    named = F.transform(F.array_sort(F.array_distinct(sources)), lambda s: F.struct(s.alias("name")))
    sized = stored(docs.select("doc_id", key.alias("text_key"), word_count(F.col("text")).alias("size"),
                               F.coalesce(named, F.array().cast("array<struct<name:string>>")).alias("pattern")))
    capacity = {tuple(s.name for s in r.pattern): r.words
                for r in sized.groupBy("pattern").agg(F.sum("size").alias("words")).collect()}
    sizes: dict = defaultdict(int)
    for pattern, words in capacity.items():
        for source in pattern:
            sizes[source] += words
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    goal = targets(_shared(sizes, capacity), {s: weights[i % len(weights)] for i, s in enumerate(ordered)}, repeats)
    flow = route(capacity, {s: round(goal[s]) for s in ordered}, repeats)
    table = [([(s,) for s in p], [sizes[s] for s in p], [goal[s] for s in p],
              min(flow[p] // words, repeats) if words else 0, flow[p] % words if words else 0)
             for p, words in capacity.items()]
    amounts = spark.createDataFrame(table, "pattern array<struct<name:string>>, source_size array<long>, "
                                           "target array<double>, rounds long, rest long")
    return take(sized, amounts, seed).withColumn("pattern", F.col("pattern.name"))


def _shared(sizes: Mapping, capacity: Mapping[tuple, int]) -> dict:
    """Sizes that add up to all words: a document of several sources counts in equal parts."""
    if all(len(p) < 2 for p in capacity):
        return dict(sizes)
    out: dict = defaultdict(float)
    for pattern, words in capacity.items():
        for source in pattern:
            out[source] += words / len(pattern)
    return out


def mixed(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (one source each) that the mix takes, with ``repeats``, the number of times it takes each.

    Rows are known by doc_id, source and text, so documents without an id, or with one that others share, count for themselves.  Rows alike in all three are
    taken as often as the first of them.  A column named repeats is replaced.
    """
    uses = (mix_sources(docs, F.array("source")).where("taken > 0")
            .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), F.element_at("pattern", 1).alias("_source"))
            .agg(F.max((F.col("taken") / F.col("size")).cast("int")).alias("_repeats")))
    same = (F.xxhash64(docs["text"]) == uses["_text"]) & docs["doc_id"].eqNullSafe(uses["_id"]) & docs["source"].eqNullSafe(uses["_source"])
    return docs.join(uses, same).select(*[docs[c] for c in docs.columns if c != "repeats"], uses["_repeats"].alias("repeats"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The word mix of the documents table, one source per document."""
    docs = read_table(spark, folder, "documents")
    return (mix_sources(docs, F.array("source"))
            .select("doc_id", "size", F.element_at("source_size", 1).alias("source_size"),
                    F.element_at("target", 1).alias("target"), "taken"))
