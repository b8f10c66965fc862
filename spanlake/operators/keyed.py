"""Per-key picks and ranks.

The newest (or oldest) row per key is computed as a grouped ``max`` (``min``)
over a struct whose leading fields are the ordering columns.  That is a
partial aggregate: each map task first reduces its rows to one per key, so a
key holding a large share of the rows never lands whole in one task.  Ties on
the ordering fields fall through to the next field, so callers always end the
ordering with a unique column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanlake.session import checkpointed



def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], newest: bool,
          columns: Sequence[str] | None) -> DataFrame:
    keys = list(keys)
    payload = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(order)],
                      F.struct(*[F.col(c) for c in payload]).alias("_row"))
    best = (F.max if newest else F.min)(packed).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best._row.{c}").alias(c) for c in payload])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (nulls lowest)."""
    return _pick(df, keys, order, True, columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the least ``order`` tuple."""
    return _pick(df, keys, order, False, columns)


def dense_rank_by_day(df: DataFrame, key: str, ts: str, rank_col: str = "day_rank",
                      max_rank: int | None = None) -> DataFrame:
    """Dense rank of the calendar date of ``ts`` within ``key``, latest date = 1.

    Rows entered on the same date share a rank.  Ranking runs over the
    distinct (key, date) pairs, which a partial aggregate produces, and the
    ranks are joined back on (key, date): a key with many rows per date is
    spread across tasks by its dates.
    """
    dated = df.withColumn("_day", F.to_date(F.col(ts)))
    days = dated.select(key, "_day").distinct()
    w = Window.partitionBy(key).orderBy(F.col("_day").desc())
    ranked = days.withColumn(rank_col, F.dense_rank().over(w))
    if max_rank is not None:
        ranked = ranked.filter(F.col(rank_col) <= max_rank)
    return dated.join(ranked, [key, "_day"]).drop("_day")


def number_within(df: DataFrame, key: str, order: str, out: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """``row_number()`` within ``key`` by ``order`` (unique within a key), without a window per key.

    Rows are range-partitioned on (key, order), so a key holding a large share
    of the rows is spread over several balanced partitions.  Each partition
    numbers its own rows of a key; a small table of row counts per
    (partition, key) gives every partition the offset of the rows of the same
    key in earlier partitions.  The partition numbers are stored first: range bounds are sampled
    anew on each evaluation, so rows and counts must not be derived from two of them.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = checkpointed(df.repartitionByRange(n, key, order).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part", key).orderBy(order)))
    counts = ranged.groupBy("_part", key).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_part", key])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
