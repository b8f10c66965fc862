"""As-of lookups and point-in-interval joins.

An as-of lookup asks, for every query row, for the best candidate row of the
same key whose time is on the right side of the query's time.  Instead of
joining every query to every candidate of its key (quadratic in the key's
history), candidates and queries are merged into one time-ordered stream per
key, and a running ``max`` over the candidates seen so far answers each
query in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_best(queries: DataFrame, candidates: DataFrame, keys: Sequence[str],
              query_time: str, cand_time: str, quality: Sequence[str],
              carry: Sequence[str], inclusive: bool, prefix: str = "prev_") -> DataFrame:
    """For each query row, the candidate with the greatest ``quality`` tuple among
    candidates of the same ``keys`` whose ``cand_time`` is <= (``inclusive``) or
    < the query's ``query_time``.

    Returns the query rows with ``prefix + c`` for every ``c`` in ``carry``
    (null when no candidate qualifies).  ``quality`` should end with a unique
    column so the pick is deterministic.
    """
    keys = list(keys)
    qcols = queries.columns
    # At equal times a candidate is visible to the query when inclusive, so it
    # sorts first (side 0); otherwise queries sort first.
    cand_side, query_side = (0, 1) if inclusive else (1, 0)
    packed = F.struct(*[F.col(c).alias(f"_q{i}") for i, c in enumerate(quality)],
                      *[F.col(c).alias(f"_c_{c}") for c in carry])
    cand = candidates.select(*keys, F.col(cand_time).alias("_t"), F.lit(cand_side).alias("_side"),
                             packed.alias("_cand"), F.lit(None).cast(queries.select(F.struct(*qcols)).schema[0].dataType).alias("_query"))
    qry = queries.select(*keys, F.col(query_time).alias("_t"), F.lit(query_side).alias("_side"),
                         F.lit(None).cast(cand.schema["_cand"].dataType).alias("_cand"),
                         F.struct(*qcols).alias("_query"))
    w = (Window.partitionBy(*keys).orderBy("_t", "_side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = cand.unionByName(qry).withColumn("_best", F.max("_cand").over(w))
    out = merged.filter(F.col("_side") == query_side)
    return out.select(*[F.col(f"_query.{c}").alias(c) for c in qcols],
                      *[F.col(f"_best._c_{c}").alias(prefix + c) for c in carry])


def newest_other_ended(spans: DataFrame, key: str, start: str, end: str, quality: Sequence[str], carry: Sequence[str],
                       prefix: str = "prev_") -> DataFrame:
    """For each span, the greatest by ``quality`` among the other spans of its ``key`` that ended by its start.

    Returns the rows of ``spans`` with ``prefix + c`` for every ``c`` in ``carry`` (null when there is none).  ``quality`` must end in
    a column that no two spans of a key share.  Every span appears twice in one time order per key: at its end as a candidate, at
    its start as a question.  The two greatest candidates so far are kept, as the greatest may be the span itself.
    """
    packed = F.struct(*[F.col(c).alias(f"_q{i}") for i, c in enumerate(quality)], *[F.col(c).alias(f"_c_{c}") for c in carry])
    own = F.struct(*spans.columns)
    twice = spans.select(F.explode(F.array(
        F.struct(F.col(key).alias("_key"), F.col(end).alias("_t"), F.lit(0).alias("_side"), packed.alias("_cand"), own.alias("_row")),
        F.struct(F.col(key).alias("_key"), F.col(start).alias("_t"), F.lit(1).alias("_side"), packed.alias("_cand"), own.alias("_row")))
    ).alias("_e")).select("_e.*")
    order = Window.partitionBy("_key").orderBy("_t", "_side")
    so_far, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)
    candidate = F.when(F.col("_side") == 0, F.col("_cand"))
    best = (twice.withColumn("_best", F.max(candidate).over(so_far)).withColumn("_earlier", F.max(candidate).over(before))
            # Of a new candidate and the greatest before it, the lesser may be the second greatest.
            .withColumn("_second", F.max(F.when((F.col("_side") == 0) & F.col("_earlier").isNotNull(),
                                               F.least("_cand", "_earlier"))).over(so_far)))
    last = f"_q{len(quality) - 1}"
    found = F.when(F.col("_best")[last] == F.col("_cand")[last], F.col("_second")).otherwise(F.col("_best"))
    return (best.where("_side = 1").withColumn("_found", found)
            .select("_row.*", *[F.col("_found")[f"_c_{c}"].alias(prefix + c) for c in carry]))


def valid_at(df: DataFrame, spans: DataFrame, keys: Sequence[str], point: str,
             eff: str = "eff_ts", term: str = "term_ts") -> DataFrame:
    """Rows of ``df`` joined to the spans of the same keys holding ``point``, half-open."""
    cond = [df[k] == spans[k] for k in keys] + [spans[eff] <= df[point], df[point] < spans[term]]
    return df.join(spans, cond, "inner")
