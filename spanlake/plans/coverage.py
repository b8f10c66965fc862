"""Coverage-span analytics: continuous enrollment, member months, snapshots and load checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.functions.codes import code, ts_lit
from spanlake.operators.keyed import latest_per_key
from spanlake.sources.tables import Tables


def eligible_spans(spans: DataFrame) -> DataFrame:
    """Spans flagged eligible, with the category normalised."""
    return (spans.filter(code("eligible") == "Y")
            .withColumn("category", code("category")))


def continuous_enrollment(spans: DataFrame, gap_days: int = 1) -> DataFrame:
    """Merge each member's eligible spans of a category into continuous periods.

    Spans belong to one period when they overlap or the later one starts at most
    ``gap_days`` after the earlier one ends; chaining is transitive.  A new
    period starts where a span begins after the running maximum end of all
    earlier spans (plus the gap).
    """
    s = eligible_spans(spans).select("member_id", "category", "row_id", "eff_ts", "term_ts")
    order = Window.partitionBy("member_id", "category").orderBy("eff_ts", "term_ts", "row_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.max("term_ts").over(before)
    starts = F.when(reach.isNull() | (F.col("eff_ts") > F.timestamp_add("DAY", F.lit(gap_days), reach)), 1).otherwise(0)
    marked = s.withColumn("_new", starts)
    periods = marked.withColumn("_period", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return (periods.groupBy("member_id", "category", "_period")
            .agg(F.min("eff_ts").alias("start_ts"), F.max("term_ts").alias("end_ts"),
                 F.count("*").alias("span_count"))
            .drop("_period"))


def _month_index(d) -> "F.Column":
    return F.year(d) * 12 + F.month(d) - 1


def member_months(spans: DataFrame, first_month: str = "2015-01-01", last_month: str = "2025-12-01") -> DataFrame:
    """Distinct members with eligible medical coverage on the first day of each month, per group.

    Each span becomes the range of month starts it holds (clipped to the
    reporting range); a member's overlapping ranges within a group are merged,
    so a member counts once per month.  Every merged range adds +1 at its
    first month and -1 after its last; per group these changes are summed and
    accumulated over at most one row per month, so no span is expanded into
    its months and the large group is reduced by partial aggregation first.
    """
    s = spans.filter((code("category") == "M") & (code("eligible") == "Y")).select(
        "group_key", "member_id", "eff_ts", "term_ts")
    lo, hi = _month_index(F.to_date(F.lit(first_month))), _month_index(F.to_date(F.lit(last_month)))
    eff_month = F.trunc(F.to_date("eff_ts"), "MM")
    first = _month_index(eff_month) + F.when(eff_month.cast("timestamp_ntz") >= F.col("eff_ts"), 0).otherwise(1)
    last = _month_index(F.to_date("term_ts"))
    ranges = (s.select("group_key", "member_id", F.greatest(first, lo).alias("_f"), F.least(last, hi).alias("_l"))
              .filter(F.col("_f") <= F.col("_l")))
    order = Window.partitionBy("group_key", "member_id").orderBy("_f", "_l")
    reach = F.max("_l").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reach.isNull() | (F.col("_f") > reach + 1), 1).otherwise(0)
    islands = (ranges.withColumn("_new", starts)
               .withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("group_key", "member_id", "_island").agg(F.min("_f").alias("_f"), F.max("_l").alias("_l")))
    changes = (islands.select("group_key", F.explode(F.array(
        F.struct(F.col("_f").alias("m"), F.lit(1).alias("d")),
        F.struct((F.col("_l") + 1).alias("m"), F.lit(-1).alias("d")))).alias("c"))
        .groupBy("group_key", F.col("c.m").alias("m")).agg(F.sum("c.d").alias("d")))
    by_month = Window.partitionBy("group_key").orderBy("m")
    levels = (changes.withColumn("members", F.sum("d").over(by_month.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_until", F.lead("m").over(by_month) - 1))
    held = levels.filter((F.col("members") > 0) & F.col("_until").isNotNull())
    months = held.select("group_key", "members", F.explode(F.sequence("m", "_until")).alias("m"))
    return months.select("group_key", F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"),
                                                  F.lit(1)).alias("month"), F.col("members").cast("long").alias("members"))


def eligibility_snapshot(spans: DataFrame, as_of: str = "2024-06-15 00:00:00") -> DataFrame:
    """Each member's newest eligible span per category holding ``as_of`` (both ends inclusive)."""
    at = ts_lit(as_of)
    live = eligible_spans(spans).filter((F.col("eff_ts") <= at) & (at <= F.col("term_ts")))
    cols = ["row_id", "group_key", "product_id", "plan_id", "eff_ts", "term_ts", "created_ts"]
    best = latest_per_key(live, ["member_id", "category"], ["created_ts", "term_ts", "row_id"], cols)
    return best.select("member_id", "category", *cols)


def span_problems(spans: DataFrame, members: DataFrame) -> DataFrame:
    """Spans with ``reason``: the first broken rule (eligibility, category, reversed,
    orphan), or null for a good span."""
    known = members.select("member_id").distinct().withColumn("_known", F.lit(True))
    j = spans.join(known, "member_id", "left")
    elig, cat = code("eligible"), code("category")
    reason = (F.when(elig.isNull() | ~elig.isin("Y", "N"), F.lit("eligibility"))
              .when(cat.isNull() | ~cat.isin("M", "D", "V"), F.lit("category"))
              .when(F.col("term_ts") < F.col("eff_ts"), F.lit("reversed"))
              .when(F.col("_known").isNull(), F.lit("orphan")))
    return j.select(*spans.columns, reason.alias("reason"))


def validate_coverage_spans(spans: DataFrame, members: DataFrame) -> DataFrame:
    """One row per span that breaks a span rule, with the first broken rule."""
    return span_problems(spans, members).filter(F.col("reason").isNotNull()).select("row_id", "reason")


def continuous_enrollment_job(spark: SparkSession, folder: str) -> DataFrame:
    return continuous_enrollment(Tables(spark, folder).coverage_spans)


def member_months_job(spark: SparkSession, folder: str) -> DataFrame:
    return member_months(Tables(spark, folder).coverage_spans)


def eligibility_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return eligibility_snapshot(Tables(spark, folder).coverage_spans)


def load_checked_spans(spark: SparkSession, spans: DataFrame, members: DataFrame, curated: str,
                       quarantine: str) -> tuple[int, int]:
    """Publish good spans to ``curated`` and bad spans with their reason to ``quarantine``;
    returns (good rows, bad rows)."""
    from spanlake.sources.publish import PublishedTable
    checked = span_problems(spans, members)
    bad = PublishedTable(spark, quarantine).replace(checked.filter(F.col("reason").isNotNull()))
    good = PublishedTable(spark, curated).replace(checked.filter(F.col("reason").isNull()).drop("reason"))
    return good, bad


def validate_coverage_spans_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the spans into a curated table and a quarantine below the checkpoint folder and
    return the quarantined (row_id, reason) rows."""
    from spanlake.session import scratch_path
    from spanlake.sources.publish import PublishedTable
    t = Tables(spark, folder)
    base = scratch_path(spark, "checked-spans")
    load_checked_spans(spark, t.coverage_spans, t.members, f"{base}/curated", f"{base}/quarantine")
    return PublishedTable(spark, f"{base}/quarantine").read().select("row_id", "reason")


def coverage_gaps(spans: DataFrame, gap_days: int = 1) -> DataFrame:
    """Lapses between a member's consecutive continuous enrollment periods of a category.

    One row per lapse: the day after the earlier period ends (``gap_start``),
    the day before the next begins (``gap_end``) and its length in days.
    """
    periods = continuous_enrollment(spans, gap_days)
    w = Window.partitionBy("member_id", "category").orderBy("start_ts")
    nxt = periods.withColumn("_next", F.lead("start_ts").over(w)).filter(F.col("_next").isNotNull())
    start, end = F.date_add(F.to_date("end_ts"), 1), F.date_sub(F.to_date("_next"), 1)
    return nxt.select("member_id", "category", start.cast("timestamp_ntz").alias("gap_start"),
                      end.cast("timestamp_ntz").alias("gap_end"),
                      (F.datediff(F.to_date("_next"), F.to_date("end_ts")) - 1).alias("gap_days"))


def coverage_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return coverage_gaps(Tables(spark, folder).coverage_spans)


def coverage_after_termination(members: DataFrame, spans: DataFrame, events: DataFrame,
                               as_of: str = "2024-06-15 00:00:00") -> DataFrame:
    """Subscribers who kept eligible coverage after their recorded termination, with the number of days until ``as_of``.

    The latest selection, reinstatement, termination or separation of a subscriber, group and category decides.  Spans become ranges of the
    days at whose start they hold; each range adds the days beyond those that earlier ones reached, so days covered twice count
    once and no span is expanded.
    """
    kinds = events.filter((code("event_level") == "S") & code("event_type").isin("SL", "RI", "TM", "SE")).select(
        "subscriber_id", "group_key", code("category").alias("category"), "entered_ts", "row_id", code("event_type").alias("kind"), "eff_ts")
    last = latest_per_key(kinds.filter("category <> 'X'"), ["subscriber_id", "group_key", "category"], ["entered_ts", "row_id"], ["kind", "eff_ts"])
    ended = last.filter(F.col("kind").isin("TM", "SE")).withColumnRenamed("eff_ts", "terminated_ts").drop("kind")
    own = ended.join(members.filter(code("relation") == "M").select("member_id", "subscriber_id").distinct(), "subscriber_id")
    day = F.to_date("eff_ts")
    days = eligible_spans(spans).select(
        "member_id", "group_key", "category", F.when(day.cast("timestamp_ntz") < F.col("eff_ts"), F.date_add(day, 1)).otherwise(day).alias("_first"),
        F.to_date("term_ts").alias("_last"))
    days = (own.join(days, ["member_id", "group_key", "category"])
            .withColumn("_first", F.greatest("_first", F.date_add(F.to_date("terminated_ts"), 1)))
            .withColumn("_last", F.least("_last", F.to_date(ts_lit(as_of)))).filter("_first <= _last"))
    key = ["subscriber_id", "member_id", "group_key", "category", "terminated_ts"]
    reached = F.max("_last").over(Window.partitionBy(*key).orderBy("_first", "_last").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.datediff("_last", F.greatest("_first", F.date_add(reached, 1))) + 1, F.lit(0))
    return (days.withColumn("_new", new).groupBy(*key)
            .agg(F.sum("_new").alias("overrun_days"), F.max("_last").alias("last_day"))
            .select("subscriber_id", "member_id", "group_key", "category", "terminated_ts", "overrun_days", "last_day"))


def double_coverage(members: DataFrame, spans: DataFrame, as_of: str = "2024-06-15 00:00:00") -> DataFrame:
    """People who are covered in one category under several member ids at ``as_of``.

    Members with the same names and birth date are one person.  Spans are reduced to one row per member and category before
    they meet the members.
    """
    at = ts_lit(as_of)
    covered = (eligible_spans(spans).filter((F.col("eff_ts") <= at) & (at <= F.col("term_ts")))
               .select("member_id", "category").distinct())
    people = (members.select("member_id", "subscriber_id", code("last_name").alias("last_name"), code("first_name").alias("first_name"),
                             F.to_date("birth_ts").alias("birth_date"))
              .filter("last_name <> '' AND first_name <> '' AND birth_date IS NOT NULL"))
    return (people.join(covered, "member_id").groupBy("last_name", "first_name", "birth_date", "category")
            .agg(F.array_sort(F.collect_set("member_id")).alias("member_ids"), F.count_distinct("subscriber_id").alias("subscribers"))
            .filter(F.size("member_ids") > 1))


def coverage_after_termination_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return coverage_after_termination(t.members, t.coverage_spans, t.enrollment_events)


def double_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return double_coverage(t.members, t.coverage_spans)
