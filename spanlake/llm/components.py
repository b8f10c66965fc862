"""Connected components of a graph given as edges between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.llm.stored import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest id of its component) for every id in ``edges`` (a, b).

    Each round points every node at the smallest label among its neighbours, then at what that label points to, and
    stops when nothing changes.  Paths halve, so long chains need few rounds.

    Both directions come from one reading of ``edges``, which may name other links of the same components when computed again.
    """
    ways = F.explode(F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = stored(edges.select(ways.alias("way")).select("way.a", "way.b").distinct())
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near")))
        # A label's own node hears of it too, so whole groups move at once.
        offers = near.join(labels, near["a"] == labels["node"]).select("node", "label", F.least("near", "label").alias("to"))
        heard = offers.groupBy("label").agg(F.min("to").alias("best"))
        moved = offers.join(heard, "label").select("node", F.col("label").alias("old"), F.least("to", "best").alias("to"))
        jump = labels.select(F.col("node").alias("to"), F.col("label").alias("next"))
        new = stored(moved.join(jump, "to", "left").select("node", "old", F.least("to", F.coalesce("next", "to")).alias("label")))
        labels = new.select("node", "label")
        if not new.where("old <> label").limit(1).count():
            return labels
