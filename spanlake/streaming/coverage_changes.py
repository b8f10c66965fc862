"""Each member's newest medical span, and whether it changed, as spans stream in.

A streaming aggregation keeps each member's distinct medical spans in the
state store (a repeated delivery of a span adds nothing).  For every member
a micro-batch touches, the newest span (creation, term date, row id) and its
previous span (the newest other span ended by its start) are computed from
that set with array functions, all on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanlake.functions.codes import code


def _state(span: Column) -> Column:
    return F.concat(span["product_id"], span["eligible"])


def coverage_change_updates(span_stream: DataFrame) -> DataFrame:
    """Updated (member, newest span, changed) rows for the members of each micro-batch."""
    med = span_stream.filter(code("category") == "M").select(
        "member_id", F.struct("created_ts", "term_ts", "row_id", "eff_ts", "product_id", "eligible").alias("s"))
    spans = med.groupBy("member_id").agg(F.collect_set("s").alias("spans"))
    cur = F.array_max("spans")
    prior = F.filter("spans", lambda p: (p["term_ts"] <= cur["eff_ts"]) & (p["row_id"] != cur["row_id"]))
    prev = F.array_max(prior)
    changed = (F.when(F.size(prior) == 0, F.lit(True))
               .when(_state(cur).isNull(), F.lit(None).cast("boolean"))
               .otherwise(_state(cur) != F.coalesce(_state(prev), F.lit(""))))
    return spans.select("member_id", cur["row_id"].alias("row_id"), cur["product_id"].alias("product_id"),
                        cur["eligible"].alias("eligible"), changed.alias("changed"))
