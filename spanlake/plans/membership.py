"""Per-key event and span lookups over membership histories.

These are the building blocks of the letter and network runs, exposed as
jobs of their own: newest and first events per subscriber, ranks by entry
day, attribute values valid on an event date, as-of lookups of previous
spans and earlier events, letter high-water marks, and the exclusion tests.
Repeated event rows share a ``row_id`` and are identical; outputs that list
events list each ``row_id`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.codes import as_int, code, never, ts_lit
from spanlake.functions.timefns import age_month_bounds
from spanlake.operators.asof import asof_best, newest_other_ended
from spanlake.operators.keyed import dense_rank_by_day, first_per_key, latest_per_key
from spanlake.plans import eligibility as E
from spanlake.sources.tables import Tables

DEFAULT_LETTER = "DMODM087"


def termination_events(ev: DataFrame) -> DataFrame:
    """Distinct subscriber terminations and separations that can start a letter."""
    e = E.events(ev)
    return (e.filter((F.col("level") == "S") & F.col("etype").isin("TM", "SE") & (F.col("cat") != "X") &
                     ~F.col("rsn").isin("DECD", "CB05"))
            .dropDuplicates(["row_id"]))


def latest_event_per_subscriber(ev: DataFrame) -> DataFrame:
    """Newest event of any kind per subscriber by entry time (ties: greatest row id)."""
    return latest_per_key(ev, ["subscriber_id"], ["entered_ts", "row_id"],
                          ["row_id", "event_type", "eff_ts", "entered_ts"])


def first_selection(ev: DataFrame) -> DataFrame:
    """Each subscriber's first selection (SL) event by entry time (ties: least row id)."""
    sel = ev.filter((code("event_level") == "S") & (code("event_type") == "SL") & (code("category") != "X"))
    return first_per_key(sel, ["subscriber_id"], ["entered_ts", "row_id"],
                         ["row_id", "group_key", "category", "eff_ts", "entered_ts"])


def rank_by_day(ev: DataFrame) -> DataFrame:
    """Dense rank of each subscriber's termination events by entry date, latest = 1."""
    t = termination_events(ev).select("row_id", "subscriber_id", "group_key", "eff_ts", "entered_ts")
    return dense_rank_by_day(t, "subscriber_id", "entered_ts").select(
        "row_id", "subscriber_id", "group_key", "eff_ts", "entered_ts", "day_rank")


def earliest_termination(ev: DataFrame) -> DataFrame:
    """Per subscriber: least effective date and number of events of the latest entry day."""
    top = rank_by_day(ev).filter(F.col("day_rank") == 1)
    return top.groupBy("subscriber_id").agg(F.min("eff_ts").alias("term_ts"),
                                            F.countDistinct("row_id").alias("events"))


def valid_at_join(ev: DataFrame, attrs: DataFrame, element: str = "ORCN") -> DataFrame:
    """Termination events with the group's attribute values valid (half-open) on their effective date.

    The interval join runs on the distinct (group, effective date) pairs and is
    joined back to events on both columns.
    """
    t = termination_events(ev).select("row_id", "group_key", "eff_ts")
    a = attrs.filter(code("element") == element.upper()).select(
        "group_key", F.col("eff_ts").alias("attr_eff_ts"), F.col("term_ts").alias("_a_term"),
        code("value").alias("value"))
    pairs = t.select("group_key", "eff_ts").distinct()
    hits = (pairs.join(a, "group_key")
            .filter((F.col("attr_eff_ts") <= F.col("eff_ts")) & (F.col("eff_ts") < F.col("_a_term")))
            .select("group_key", "eff_ts", "attr_eff_ts", "value").distinct())
    return t.join(hits, ["group_key", "eff_ts"]).select("row_id", "attr_eff_ts", "value").distinct()


def medical_spans(spans: DataFrame) -> DataFrame:
    return spans.filter(code("category") == "M")


def with_previous_span(spans: DataFrame) -> DataFrame:
    """Medical spans with prev_row_id, prev_product_id and prev_eligible: the member's newest other medical span (by
    creation, then term date, then row id) that ended by their start."""
    m = medical_spans(spans).select("row_id", "member_id", "eff_ts", "term_ts", "created_ts", "product_id", "eligible")
    return newest_other_ended(m, "member_id", "eff_ts", "term_ts", ["created_ts", "term_ts", "row_id"],
                              ["row_id", "product_id", "eligible"])


def previous_span(spans: DataFrame) -> DataFrame:
    """For each medical span, the member's previous one."""
    return with_previous_span(spans).select("row_id", "prev_row_id", "prev_product_id", "prev_eligible")


def changed_state(spans: DataFrame) -> DataFrame:
    """Whether each medical span's product and eligibility (as stored) differ from its previous span's."""
    state = F.concat("product_id", "eligible")
    changed = (F.when(F.col("prev_row_id").isNull(), F.lit(True))
               .when(state.isNull(), F.lit(None).cast("boolean"))
               .otherwise(state != F.coalesce(F.concat("prev_product_id", "prev_eligible"), F.lit(""))))
    return with_previous_span(spans).select("row_id", changed.alias("changed"))


def earlier_events(ev: DataFrame) -> DataFrame:
    """For each member separation, the subscriber's latest termination (by entry time,
    then row id) in the same group effective strictly before it."""
    e = E.events(ev)
    cur = (e.filter((F.col("level") == "M") & (F.col("etype") == "SE") & (F.col("cat") != "X"))
           .dropDuplicates(["row_id"]).select("row_id", "subscriber_id", "group_key", "eff_ts"))
    cand = e.filter((F.col("level") == "S") & (F.col("etype") == "TM") & (F.col("cat") != "X"))
    best = asof_best(cur, cand, ["subscriber_id", "group_key"], "eff_ts", "eff_ts",
                     ["entered_ts", "row_id"], ["row_id", "eff_ts"], inclusive=False, prefix="prior_")
    return best.select("row_id", "prior_row_id", "prior_eff_ts")


def newer_than_history(ev: DataFrame, groups: DataFrame, history: DataFrame,
                       letter_id: str = DEFAULT_LETTER) -> DataFrame:
    """Whether each member event was entered after the last letter of that kind sent to
    the member for the event's group (1900-01-01 when none)."""
    mev = ev.filter(code("event_level") == "M").dropDuplicates(["row_id"]).select(
        "row_id", "member_id", "group_key", "entered_ts")
    keys = mev.select("member_id", "group_key").distinct()
    hw = E.letter_high_water(history, letter_id).select(
        "member_id", F.col("group_id").alias("_gid"), "last_created")
    last = (keys.join(groups.select("group_key", F.trim("group_id").alias("_gid")), "group_key", "left")
            .join(hw, ["member_id", "_gid"], "left")
            .select("member_id", "group_key", "last_created"))
    last_letter = F.coalesce("last_created", never())
    return (mev.join(last, ["member_id", "group_key"], "left")
            .select("row_id", "member_id", last_letter.alias("last_letter"),
                    (F.col("entered_ts") > last_letter).alias("newer")))


def created_on_day(spans: DataFrame, day: str = "2017-01-10", lag_days: int = 30) -> DataFrame:
    """Spans created on the calendar date ``lag_days`` before ``day``."""
    target = F.date_sub(F.to_date(F.lit(day)), lag_days)
    lo, hi = target.cast("timestamp_ntz"), F.date_add(target, 1).cast("timestamp_ntz")
    return (spans.filter((F.col("created_ts") >= lo) & (F.col("created_ts") < hi))
            .select("row_id", "member_id", "created_ts", "product_id"))


def dependant_age_bounds(members: DataFrame, years: int = 26) -> DataFrame:
    """First and last day of the month in which each dependant reaches ``years``."""
    start, end = age_month_bounds("birth_ts", years)
    return (members.filter(code("relation").isin("D", "S") & F.col("birth_ts").isNotNull())
            .select("member_id", start.alias("month_start"), end.alias("month_end")))


def attribute_as_int(attrs: DataFrame) -> DataFrame:
    """Attribute text values read as 32-bit integers where they are integers."""
    return (attrs.select("group_key", "element", "value", "eff_ts").distinct()
            .withColumn("as_int", as_int("value")))


def preferred_event(members: DataFrame, ev: DataFrame, rules: E.LetterRules = E.LetterRules()) -> DataFrame:
    """For each spouse, the reinstatement to use: the subscriber's latest if any, else the spouse's own."""
    spouses = members.filter(code("relation").isin("H", "W"))
    return E.preferred_reinstatement(spouses, E.events(ev), rules).select("member_id", "source", "row_id", "eff_ts")


PLACEHOLDER_PROVIDERS = ("P8", "P9")


def without_active_provider(members: DataFrame, assignments: DataFrame, ts: str = "2017-01-10 00:00:00") -> DataFrame:
    """Members whose medical primary provider assignment with the latest term date is not a
    real provider still active after ``ts``."""
    mp = assignments.filter(code("pcp_type") == "MP")
    latest = latest_per_key(mp, ["member_id"], ["term_ts", "row_id"], ["provider_id", "term_ts"])
    pid = F.upper(F.col("provider_id"))
    real = pid.isNotNull() & ~pid.startswith(PLACEHOLDER_PROVIDERS[0]) & ~pid.startswith(PLACEHOLDER_PROVIDERS[1])
    active = latest.filter(real & (F.col("term_ts") > ts_lit(ts))).select("member_id")
    return members.select("member_id").join(active, "member_id", "left_anti")


def member_terminations(ev: DataFrame) -> DataFrame:
    """Distinct (member, effective date) of member-level terminations."""
    return (ev.filter((code("event_level") == "M") & (code("event_type") == "TM") & (code("category") != "X"))
            .select("member_id", F.col("eff_ts").alias("term_ts")).distinct())


def group_profile(groups: DataFrame, attrs: DataFrame, as_of: str = "2024-06-15 00:00:00") -> DataFrame:
    """One row per group with its GRSZ, CTST and ORCN values current at ``as_of``
    (greatest effective date, ties by greatest value)."""
    at = ts_lit(as_of)
    cur = (attrs.filter((F.col("eff_ts") <= at) & (at < F.col("term_ts")))
           .select("group_key", code("element").alias("el"), "eff_ts", code("value").alias("v"))
           .filter(F.col("el").isin("GRSZ", "CTST", "ORCN")))
    best = latest_per_key(cur, ["group_key", "el"], ["eff_ts", "v"], ["v"])
    wide = best.groupBy("group_key").agg(*[F.max(F.when(F.col("el") == e, F.col("v"))).alias(e.lower())
                                           for e in ("GRSZ", "CTST", "ORCN")])
    return (groups.select("group_key", "group_id", code("status").alias("status"))
            .join(wide, "group_key", "left"))


# How renewal dates are written: the shape of the text and its date pattern.
RENEWAL_DATES = {r"^\d{4}-\d{2}-\d{2}$": "yyyy-MM-dd", r"^\d{8}$": "yyyyMMdd", r"^\d{2}/\d{2}/\d{4}$": "MM/dd/yyyy"}


def renewal_calendar(groups: DataFrame, attrs: DataFrame, spans: DataFrame, as_of: str = "2024-06-15 00:00:00") -> DataFrame:
    """Every live group with the month of its renewal and its number of members eligible at ``as_of``.

    A group without a readable renewal date has a null month.  Members are counted once per group before the count, so a very large
    group is spread over them.
    """
    at = ts_lit(as_of)
    text = code("value")
    date = F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, pattern)) for shape, pattern in RENEWAL_DATES.items()])
    current = attrs.filter((code("element") == "RNWL") & (F.col("eff_ts") <= at) & (at < F.col("term_ts")))
    # Of the newest rows, those without a date come last.
    renewal = current.groupBy("group_key").agg(F.max(F.struct("eff_ts", date.alias("day")))["day"].alias("_day"))
    eligible = (spans.filter((code("eligible") == "Y") & (F.col("eff_ts") <= at) & (at <= F.col("term_ts")))
                .select("group_key", "member_id").distinct().groupBy("group_key").agg(F.count("*").alias("members")))
    live = groups.filter((code("status") != "TM") & (F.col("group_term_ts") > at)).select("group_key", "group_id", "group_name")
    return live.join(renewal, "group_key", "left").join(eligible, "group_key", "left").select(
        F.trunc("_day", "MM").alias("renewal_month"), "group_key", "group_id", "group_name",
        F.coalesce("members", F.lit(0).cast("long")).alias("members"))


# Jobs over a folder of tables.

def renewal_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return renewal_calendar(t.employer_groups, t.group_attributes, t.coverage_spans)


def latest_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_event_per_subscriber(Tables(spark, folder).enrollment_events)


def first_per_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return first_selection(Tables(spark, folder).enrollment_events)


def rank_by_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return rank_by_day(Tables(spark, folder).enrollment_events)


def earliest_termination_job(spark: SparkSession, folder: str) -> DataFrame:
    return earliest_termination(Tables(spark, folder).enrollment_events)


def valid_at_join_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return valid_at_join(t.enrollment_events, t.group_attributes)


def previous_span_job(spark: SparkSession, folder: str) -> DataFrame:
    return previous_span(Tables(spark, folder).coverage_spans)


def changed_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return changed_state(Tables(spark, folder).coverage_spans)


def earlier_events_job(spark: SparkSession, folder: str) -> DataFrame:
    return earlier_events(Tables(spark, folder).enrollment_events)


def letter_high_water_job(spark: SparkSession, folder: str) -> DataFrame:
    return E.letter_high_water(Tables(spark, folder).letter_history)


def newer_than_history_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return newer_than_history(t.enrollment_events, t.employer_groups, t.letter_history)


def created_on_day_job(spark: SparkSession, folder: str) -> DataFrame:
    return created_on_day(Tables(spark, folder).coverage_spans, "2017-01-10", 30)


def age_month_bounds_job(spark: SparkSession, folder: str) -> DataFrame:
    return dependant_age_bounds(Tables(spark, folder).members)


def attribute_as_int_job(spark: SparkSession, folder: str) -> DataFrame:
    return attribute_as_int(Tables(spark, folder).group_attributes)


def preferred_event_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return preferred_event(t.members, t.enrollment_events)


def without_active_provider_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return without_active_provider(t.members, t.provider_assignments)


def drop_still_covered_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return E.drop_still_covered(member_terminations(t.enrollment_events), t.coverage_spans)


def keep_ever_eligible_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return E.keep_ever_eligible(member_terminations(t.enrollment_events), t.coverage_spans)


def group_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return group_profile(t.employer_groups, t.group_attributes)


def require_group_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return E.require_group_attributes(t.employer_groups, t.group_attributes)


def subscriber_terminations_job(spark: SparkSession, folder: str) -> DataFrame:
    return E.subscriber_terminations(E.Membership.from_folder(spark, folder))


def spouse_terminations_job(spark: SparkSession, folder: str) -> DataFrame:
    return E.spouse_terminations(E.Membership.from_folder(spark, folder))


def dependent_age_outs_job(spark: SparkSession, folder: str) -> DataFrame:
    return E.dependent_age_outs(E.Membership.from_folder(spark, folder))


def age_out_forecast(members: DataFrame, as_of: str = "2024-06-15 00:00:00", months: int = 12,
                     years: int = 26) -> DataFrame:
    """Dependants whose age-limit month starts within the ``months`` months from ``as_of``'s month,
    with that month's bounds, for advance notices."""
    first = F.trunc(F.to_date(ts_lit(as_of)), "MM").cast("timestamp_ntz")
    last = F.add_months(F.trunc(F.to_date(ts_lit(as_of)), "MM"), months - 1).cast("timestamp_ntz")
    start, end = age_month_bounds("birth_ts", years)
    deps = members.filter(code("relation").isin("D", "S") & F.col("birth_ts").isNotNull())
    return (deps.select("member_id", "subscriber_id", "group_key", start.alias("month_start"), end.alias("month_end"))
            .filter(F.col("month_start").between(first, last)))


def age_out_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return age_out_forecast(Tables(spark, folder).members)
