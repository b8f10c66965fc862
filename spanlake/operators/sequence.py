"""Gaps between consecutive rows of a time-ordered sequence.

A global ``lead`` over an unpartitioned window moves every row into one task.
Here the rows are cut into time ranges of about equal size, whatever their times: ``lead`` runs
inside each range, and the last row of a range takes the first time of the
next range from a summary with one row per range.  The result equals the global ``lead``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlake.functions.timefns import micros_between
from spanlake.session import checkpointed


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` with ``_range``, the number of the range of ``order`` that a row lies in; ranges hold about as many rows each.

    The result is stored: range bounds are sampled anew on each evaluation, so everything that uses ``_range`` must start from one.
    """
    return checkpointed(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))


def with_next_time(df: DataFrame, ts: str, tiebreak: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Adds ``next_ts`` (the next row's ``ts`` in (``ts``, ``tiebreak``) order within
    ``partition_by``; null on the last row) and ``first_ts`` (the partition's first ``ts``)."""
    parts = list(partition_by)
    ranged = in_ranges(df, [*parts, ts, tiebreak])
    inner = Window.partitionBy(*parts, "_range").orderBy(ts, tiebreak)
    stepped = ranged.withColumn("_lead", F.lead(ts).over(inner))

    whole = Window.partitionBy(*parts)
    summary = (ranged.groupBy(*parts, "_range").agg(F.min(ts).alias("_first"))
               .select(F.struct(*parts, "_range").alias("_key"), F.lead("_first").over(whole.orderBy("_range")).alias("_next"),
                       F.min("_first").over(whole).alias("first_ts")))
    same = reduce(lambda a, b: a & b, [stepped[c].eqNullSafe(summary["_key"][c]) for c in [*parts, "_range"]])
    return (stepped.join(summary, same).withColumn("next_ts", F.coalesce("_lead", "_next"))
            .select(*df.columns, "first_ts", "next_ts"))


def runtime_micros(ts: str = "log_ts") -> "F.Column":
    """Gap to the next row; on the last row the time since the first row."""
    return F.coalesce(micros_between(ts, "next_ts"), micros_between("first_ts", ts))
