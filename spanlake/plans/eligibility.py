"""Termination-letter eligibility over effective-dated membership histories.

Inputs are the raw extracts: ``employer_groups``, ``group_attributes``
(entity-attribute-value rows), ``members``, ``coverage_spans``,
``enrollment_events`` (subscriber ``S`` and member ``M`` level) and
``letter_history``.  Codes are compared blank-trimmed and upper-cased; a null
code fails every code test.

Three populations are found for a run date: subscribers whose latest
termination has had no letter, spouses whose latest separation has had no
letter, and dependants who reach the age limit.  ``termination_letters``
unions them and removes members still covered or never eligible.

Plan shape: each population reads a table once per kind of question.  A group is one row with its flag spans in an array; a person's
events are gathered in one aggregate, and "latest", "first" and "previous" are picked from the array; span tests are reduced to
per (member, group, category) flags before joining.  Repeated event rows (same ``row_id``) are
identical and fall together when gathered.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.codes import as_int, code, never, ts_lit
from spanlake.functions.timefns import age_month_bounds
from spanlake.operators.keyed import latest_per_key
from spanlake.sources.tables import Tables

OUTPUT = ["subscriber_id", "member_id", "group_id", "term_ts", "source_id"]


@dataclass(frozen=True)
class LetterRules:
    """Parameters of a termination-letter run."""

    run_ts: str = "2024-06-15 00:00:00"
    go_live: str = "2020-01-01 00:00:00"
    letter_id: str = "DMODM087"
    group_sizes: tuple[int, ...] = (1, 2)
    state: str = "OR"
    age_limit: int = 26
    # Reasons that never start a subscriber termination.
    subscriber_excluded_reasons: tuple[str, ...] = ("DECD", "CB05")
    # Reasons that never start a member termination or separation.
    member_excluded_reasons: tuple[str, ...] = ("DECD", "CB05", "BIRT", "CONF")
    # Family indicators of subscriber events that apply to a spouse.
    family_indicators: tuple[str, ...] = ("A", "B", "")

    @property
    def run(self) -> Column:
        return ts_lit(self.run_ts)

    @property
    def run_day(self) -> Column:
        return F.to_date(self.run)


@dataclass
class Membership:
    """The raw membership extracts one run reads."""

    employer_groups: DataFrame
    group_attributes: DataFrame
    members: DataFrame
    coverage_spans: DataFrame
    enrollment_events: DataFrame
    letter_history: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Membership":
        t = Tables(spark, folder)
        return cls(t.employer_groups, t.group_attributes, t.members, t.coverage_spans,
                   t.enrollment_events, t.letter_history)


# Normalised views.

def events(ev: DataFrame) -> DataFrame:
    """Events with normalised code columns ``level``, ``etype``, ``cat``, ``rsn``, ``fam``."""
    return ev.select("row_id", "subscriber_id", "member_id", "group_key", "eff_ts", "entered_ts",
                     code("event_level").alias("level"), code("event_type").alias("etype"),
                     code("category").alias("cat"), code("reason").alias("rsn"),
                     code("family_ind").alias("fam"))


def _not_reason(reasons) -> Column:
    # A null reason makes ``isin`` null and so fails, as the source rules intend.
    return ~F.col("rsn").isin(list(reasons))


def letter_groups(groups: DataFrame, attrs: DataFrame, rules: LetterRules = LetterRules()) -> DataFrame:
    """Groups that letters are for, one row each: not terminated, of an allowed size, in the target state, with both
    attribute rows (and the group) unexpired at the run time.  ``flagged`` holds the spans in which a group carries the ORCN flag."""
    element, value = code("element"), code("value")
    live = (F.col("term_ts") > rules.run) & (F.col("group_term_ts") > rules.run)
    facts = attrs.groupBy("group_key").agg(
        F.max(live & (element == "GRSZ") & as_int("value").isin(list(rules.group_sizes))).alias("_sized"),
        F.max(live & (element == "CTST") & (value == rules.state)).alias("_stated"),
        F.collect_set(F.when((element == "ORCN") & (value == "Y"), F.struct("eff_ts", "term_ts"))).alias("flagged"))
    return (groups.filter(code("status") != "TM").join(facts.filter("_sized AND _stated"), "group_key")
            .select("group_key", "group_id", "flagged"))


def require_group_attributes(groups: DataFrame, attrs: DataFrame, rules: LetterRules = LetterRules()) -> DataFrame:
    """Key and id of the groups that letters are for."""
    return letter_groups(groups, attrs, rules).select("group_key", "group_id")


def flagged_on(point: str) -> Column:
    """Whether one of the group's flag spans holds ``point`` (half-open)."""
    return F.exists("flagged", lambda span: (span["eff_ts"] <= F.col(point)) & (F.col(point) < span["term_ts"]))


def letter_high_water(history: DataFrame, letter_id: str | None = None) -> DataFrame:
    """Latest letter creation and key date per (letter, member, trimmed group id)."""
    h = history.select(code("letter_id").alias("letter_id"), "member_id",
                       F.trim("group_id").alias("group_id"), "created_ts", "key_ts")
    if letter_id is not None:
        h = h.filter(F.col("letter_id") == letter_id.strip().upper())
    return h.groupBy("letter_id", "member_id", "group_id").agg(
        F.max("created_ts").alias("last_created"), F.max("key_ts").alias("last_key"),
        F.count("*").alias("letters"))


def _with_last_letter(df: DataFrame, history: DataFrame, rules: LetterRules) -> DataFrame:
    hw = letter_high_water(history, rules.letter_id).select(
        "member_id", F.col("group_id").alias("_gid"), "last_created", "last_key")
    joined = df.withColumn("_gid", F.trim("group_id")).join(hw, ["member_id", "_gid"], "left").drop("_gid")
    return (joined.withColumn("last_created", F.coalesce("last_created", never()))
            .withColumn("last_key", F.coalesce("last_key", never())))


def span_flags(spans: DataFrame, rules: LetterRules, nonzero: bool) -> DataFrame:
    """Per (member, group, category M/D): whether an open eligible span and a
    not-eligible span exist, among spans starting before the run."""
    s = spans.select("member_id", "group_key", "eff_ts", "term_ts", "created_ts",
                     code("category").alias("cat"), code("eligible").alias("elig"))
    s = s.filter(F.col("cat").isin("M", "D") & (F.col("eff_ts") < rules.run))
    if nonzero:
        s = s.filter(F.col("eff_ts") != F.col("term_ts"))
    open_y = (F.col("elig") == "Y") & ((F.col("term_ts") >= rules.run) |
                                       (F.to_date("created_ts") == rules.run_day))
    return s.groupBy("member_id", "group_key", "cat").agg(
        F.max(F.coalesce(open_y, F.lit(False))).alias("any_y"),
        F.max(F.coalesce(F.col("elig") == "N", F.lit(False))).alias("any_n"))


def _population(members: DataFrame, groups: DataFrame, relations) -> DataFrame:
    return (members.filter(code("relation").isin(list(relations)))
            .join(groups, "group_key")
            .select("member_id", "subscriber_id", "group_key", "group_id", "source_id", "birth_ts", "flagged"))


def _in_group(events: Column) -> Column:
    """The events of an array that belong to the row's own group."""
    return F.filter(events, lambda e: e["group_key"] == F.col("group_key"))


# Populations.  A person's history is a bounded set of events, so each person's events are gathered once and all picks are
# made from them.

def subscriber_terminations(m: Membership, rules: LetterRules = LetterRules()) -> DataFrame:
    """Subscribers whose latest termination has had no letter, with the least qualifying date."""
    subs = _population(m.members, letter_groups(m.employer_groups, m.group_attributes, rules), ["M"]).drop("birth_ts")
    ev = events(m.enrollment_events).filter((F.col("level") == "S") & (F.col("cat") != "X") &
                                            F.col("etype").isin("TM", "SE", "SL", "RI"))
    ends = F.col("etype").isin("TM", "SE") & _not_reason(rules.subscriber_excluded_reasons)
    pick = F.struct("entered_ts", "row_id", "group_key", "cat", "eff_ts")
    picks = ev.groupBy("subscriber_id").agg(
        F.collect_set(F.when(ends, F.struct(F.to_date("entered_ts").alias("day"), "group_key", "eff_ts", "entered_ts"))).alias("ends"),
        F.min(F.when(F.col("etype") == "SL", pick)).alias("sl"), F.max(F.when(F.col("etype") == "RI", pick)).alias("ri"))
    # Days are ranked over all of a subscriber's groups; the group is matched afterwards.
    picks = picks.withColumn("last_day", F.array_max("ends")["day"])
    picks = picks.withColumn("day_before", F.array_max(F.filter("ends", lambda e: e["day"] < F.col("last_day")))["day"])

    cand = subs.join(picks, "subscriber_id").withColumn("ends", _in_group(F.col("ends")))
    before = F.filter("ends", lambda e: e["day"] == F.col("day_before"))
    cand = (cand.withColumn("prev_eff", F.array_min(F.transform(before, lambda e: e["eff_ts"])))
            .withColumn("cur", F.explode(F.filter("ends", lambda e: e["day"] == F.col("last_day"))))
            .select("subscriber_id", "member_id", "group_key", "group_id", "source_id", "flagged", "sl", "ri", "prev_eff",
                    F.col("cur.eff_ts").alias("cur_eff"), F.col("cur.entered_ts").alias("cur_entered")))
    cand = _with_last_letter(cand.filter(flagged_on("cur_eff")).drop("flagged"), m.letter_history, rules)
    cand = cand.filter((F.col("cur_entered") > F.col("last_created")) & (F.col("cur_entered") >= ts_lit(rules.go_live)))
    cand = cand.join(span_flags(m.coverage_spans, rules, nonzero=True), ["member_id", "group_key"])

    def own(event: str) -> Column:
        same = (F.col(event)["group_key"] == F.col("group_key")) & (F.col(event)["cat"] == F.col("cat"))
        return F.when(same, F.col(event)["eff_ts"])

    n_branch = (F.col("any_n") & (F.col("cur_eff") > own("sl")) &
                F.coalesce(own("ri"), F.col("cur_eff")).between(F.coalesce(F.col("prev_eff"), F.col("cur_eff")),
                                                                F.col("cur_eff")))
    ok = cand.filter(F.col("any_y") | F.coalesce(n_branch, F.lit(False)))
    return (ok.groupBy("subscriber_id", "member_id", "group_id", "source_id")
            .agg(F.min("cur_eff").alias("term_ts")).select(*OUTPUT))


def _for_family(rules: LetterRules) -> Column:
    """Subscriber events that apply to a spouse too."""
    return ((F.col("level") == "S") & (F.col("cat") != "X") & _not_reason(rules.subscriber_excluded_reasons) &
            F.col("fam").isin(list(rules.family_indicators)))


def preferred_reinstatement(spouses: DataFrame, ev: DataFrame, rules: LetterRules) -> DataFrame:
    """Per spouse (member_id, subscriber_id, group_key): the subscriber's latest
    reinstatement in the spouse's group if any, else the spouse's own latest."""
    sub = latest_per_key(ev.filter(_for_family(rules) & (F.col("etype") == "RI")), ["subscriber_id", "group_key"],
                         ["entered_ts", "row_id"], ["row_id", "eff_ts"])
    own_ev = ev.filter((F.col("level") == "M") & (F.col("etype") == "RI") & (F.col("cat") != "X") &
                       _not_reason(rules.member_excluded_reasons))
    own = latest_per_key(own_ev, ["member_id", "group_key"], ["entered_ts", "row_id"], ["row_id", "eff_ts"])
    j = (spouses.select("member_id", "subscriber_id", "group_key")
         .join(sub.select("subscriber_id", "group_key", F.col("row_id").alias("s_row"), F.col("eff_ts").alias("s_eff")),
               ["subscriber_id", "group_key"], "left")
         .join(own.select("member_id", "group_key", F.col("row_id").alias("m_row"), F.col("eff_ts").alias("m_eff")),
               ["member_id", "group_key"], "left"))
    has_sub = F.col("s_row").isNotNull()
    return (j.filter(has_sub | F.col("m_row").isNotNull())
            .select("member_id", "subscriber_id", "group_key",
                    F.when(has_sub, F.lit("S")).otherwise(F.lit("M")).alias("source"),
                    F.when(has_sub, F.col("s_row")).otherwise(F.col("m_row")).alias("row_id"),
                    F.when(has_sub, F.col("s_eff")).otherwise(F.col("m_eff")).alias("eff_ts")))


def spouse_terminations(m: Membership, rules: LetterRules = LetterRules()) -> DataFrame:
    """Spouses whose latest separation has had no letter; subscriber events win over the spouse's own."""
    spouses = _population(m.members, letter_groups(m.employer_groups, m.group_attributes, rules), ["H", "W"]).drop("birth_ts")
    ev = events(m.enrollment_events)
    event = F.struct("entered_ts", "row_id", "group_key", "eff_ts")
    own = ev.filter((F.col("level") == "M") & (F.col("cat") != "X") & F.col("etype").isin("SE", "RI") &
                    _not_reason(rules.member_excluded_reasons))
    own = own.groupBy("member_id").agg(F.collect_set(F.when(F.col("etype") == "SE", event)).alias("ends"),
                                       F.collect_set(F.when(F.col("etype") == "RI", event)).alias("returns"))
    family = ev.filter(_for_family(rules) & F.col("etype").isin("RI", "TM")).groupBy("subscriber_id", "group_key").agg(
        F.max(F.when(F.col("etype") == "RI", event)).alias("sub_return"), F.max(F.when(F.col("etype") == "TM", event)).alias("sub_end"))

    # The latest separation counts over all groups; it must then be one of the spouse's own group.
    cand = (spouses.join(own, "member_id").withColumn("cur", F.array_max("ends"))
            .filter(F.col("cur.group_key") == F.col("group_key"))
            .withColumn("cur_eff", F.col("cur.eff_ts")).withColumn("cur_entered", F.col("cur.entered_ts")))
    earlier = F.filter(_in_group(F.col("ends")), lambda e: e["eff_ts"] < F.col("cur_eff"))
    cand = (cand.filter(flagged_on("cur_eff")).withColumn("own_end", F.array_max(earlier))
            .withColumn("own_return", F.array_max(_in_group(F.col("returns")))).drop("flagged", "ends", "returns", "cur"))
    cand = _with_last_letter(cand, m.letter_history, rules)
    cand = cand.filter((F.col("cur_entered") > F.col("last_created")) & (F.col("cur_entered") >= ts_lit(rules.go_live)))
    cand = (cand.join(family, ["subscriber_id", "group_key"], "left")
            .withColumn("r_eff", F.coalesce("sub_return", "own_return")["eff_ts"])
            .withColumn("p_eff", F.coalesce("sub_end", "own_end")["eff_ts"]))
    cand = cand.join(span_flags(m.coverage_spans, rules, nonzero=True), ["member_id", "group_key"])
    n_branch = F.col("any_n") & (F.col("r_eff").between(F.col("p_eff"), F.col("cur_eff")) |
                                 (F.col("r_eff").isNull() & F.col("p_eff").isNull()))
    ok = cand.filter(F.col("any_y") | F.coalesce(n_branch, F.lit(False)))
    return ok.select("subscriber_id", "member_id", "group_id", F.col("cur_eff").alias("term_ts"),
                     "source_id").distinct()


def dependent_age_outs(m: Membership, rules: LetterRules = LetterRules()) -> DataFrame:
    """Dependants reaching the age limit, terminated on the last day of that birthday month."""
    start, end = age_month_bounds("birth_ts", rules.age_limit)
    deps = (_population(m.members, letter_groups(m.employer_groups, m.group_attributes, rules), ["D", "S"])
            .filter(F.col("birth_ts").isNotNull()).withColumn("start", start).withColumn("end", end).drop("birth_ts"))
    deps = deps.filter((F.col("end") >= ts_lit(rules.go_live)) & flagged_on("end")).drop("flagged")
    deps = _with_last_letter(deps, m.letter_history, rules).filter(F.col("start") > F.col("last_key"))

    ev = events(m.enrollment_events)
    # The subscriber must have some event in the group; its terminations are needed for spans that aren't eligible.
    family = ev.filter(F.col("level") == "S").groupBy("subscriber_id", "group_key").agg(
        F.collect_set(F.when(F.col("etype") == "TM", F.struct("eff_ts", F.to_date("entered_ts").alias("day")))).alias("sub_ends"))
    own = (ev.filter((F.col("level") == "M") & F.col("etype").isin("TM", "SE") & (F.col("cat") != "X") &
                     _not_reason(rules.member_excluded_reasons))
           .groupBy("member_id", "group_key").agg(F.collect_set(F.struct("row_id", "etype", "eff_ts", "entered_ts")).alias("ends")))
    cand = (deps.join(family, ["subscriber_id", "group_key"]).join(own, ["member_id", "group_key"], "left")
            .withColumn("e", F.explode_outer("ends")).drop("ends"))
    cand = cand.filter(((F.col("start") <= rules.run) | ((F.col("e.etype") == "SE") & (F.col("e.eff_ts") == F.col("end")))) &
                       (F.to_date(F.coalesce("e.entered_ts", rules.run)) == rules.run_day))
    other = F.exists("sub_ends", lambda t: (t["eff_ts"] != F.col("e.eff_ts")) & (t["day"] >= F.to_date("e.entered_ts")))
    cand = (cand.withColumn("n_ok", F.coalesce(other, F.lit(False))).drop("sub_ends", "e")
            .join(span_flags(m.coverage_spans, rules, nonzero=False), ["member_id", "group_key"]))
    ok = cand.filter(F.col("any_y") | (F.col("any_n") & F.col("n_ok")))
    return ok.select("subscriber_id", "member_id", "group_id", F.col("end").alias("term_ts"),
                     "source_id").distinct()


def coverage_exclusions(spans: DataFrame) -> DataFrame:
    """Per member: the latest term date of an eligible medical or dental span, and
    whether any eligible span of any category exists."""
    s = spans.select("member_id", "term_ts", code("category").alias("cat"), code("eligible").alias("elig"))
    return s.groupBy("member_id").agg(
        F.max(F.when((F.col("elig") == "Y") & F.col("cat").isin("M", "D"), F.col("term_ts"))).alias("covered_to"),
        F.max(F.coalesce(F.col("elig") == "Y", F.lit(False))).alias("ever_eligible"))


def drop_still_covered(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows whose member has no eligible M/D span, in any group, ending after ``term_ts``."""
    cov = coverage_exclusions(spans).select("member_id", "covered_to")
    return (rows.join(cov, "member_id", "left")
            .filter(F.col("covered_to").isNull() | (F.col("covered_to") <= F.col("term_ts")))
            .drop("covered_to"))


def keep_ever_eligible(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Rows whose member has at least one eligible span of any category."""
    ever = coverage_exclusions(spans).filter("ever_eligible").select("member_id")
    return rows.join(ever, "member_id", "left_semi")


def termination_letters(m: Membership, rules: LetterRules = LetterRules()) -> DataFrame:
    """The whole run: the three populations as a bag union, less members still
    covered beyond the termination date or never eligible."""
    rows = (subscriber_terminations(m, rules).unionByName(spouse_terminations(m, rules))
            .unionByName(dependent_age_outs(m, rules)))
    cov = coverage_exclusions(m.coverage_spans)
    return (rows.join(cov, "member_id", "left")
            .filter(F.coalesce(F.col("ever_eligible"), F.lit(False)) &
                    (F.col("covered_to").isNull() | (F.col("covered_to") <= F.col("term_ts"))))
            .select(*OUTPUT))


def termination_letters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the run's rows to a work table below the checkpoint folder and return them."""
    from spanlake.session import scratch_path
    from spanlake.sources.publish import PublishedTable
    work = PublishedTable(spark, scratch_path(spark, "letter-work"))
    work.replace(termination_letters(Membership.from_folder(spark, folder)))
    return work.read()


def letter_rows(letters: DataFrame, rules: LetterRules, recorded_ts: str | None = None) -> DataFrame:
    """Letter-history rows recording a run's letters."""
    created = ts_lit(recorded_ts) if recorded_ts else F.timestamp_add("DAY", F.lit(1), rules.run)
    return letters.select(F.lit(rules.letter_id).alias("letter_id"), "member_id", F.trim("group_id").alias("group_id"),
                          created.alias("created_ts"), F.col("term_ts").alias("key_ts"))


def record_sent_letters(spark: SparkSession, m: Membership, history_root: str, rules: LetterRules = LetterRules(),
                        recorded_ts: str | None = None) -> DataFrame:
    """Compute the run's letters against the letter-history table at ``history_root`` and append
    them in one all-or-nothing commit tagged by the run; returns the appended rows.

    A rerun with the same parameters finds its tag committed and appends
    nothing; a run stopped before the commit leaves the history unchanged.
    """
    from spanlake.sources.publish import PublishedTable
    history = PublishedTable(spark, history_root)
    parameters = hashlib.sha256(f"{rules!r} {recorded_ts!r}".encode()).hexdigest()
    tag = f"letters:{rules.letter_id}:{rules.run_ts}:{parameters}"
    if tag in history.tags():
        return spark.createDataFrame([], letter_rows(termination_letters(m, rules), rules, recorded_ts).schema)
    current = Membership(m.employer_groups, m.group_attributes, m.members, m.coverage_spans,
                         m.enrollment_events, history.read())
    staged = PublishedTable(spark, f"{history_root}/_staged/{hashlib.sha1(tag.encode()).hexdigest()}")
    staged.replace(letter_rows(termination_letters(current, rules), rules, recorded_ts))
    rows = staged.read()
    history.append(rows, tag=tag)
    return rows


def letter_run_summary(m: Membership, rules: LetterRules = LetterRules()) -> DataFrame:
    """Per population of a run: rows found, rows dropped as still covered, rows dropped as never
    eligible, and rows kept; the kept rows add up to ``termination_letters``."""
    pops = [("subscriber", subscriber_terminations(m, rules)), ("spouse", spouse_terminations(m, rules)),
            ("dependant", dependent_age_outs(m, rules))]
    rows = None
    for name, df in pops:
        tagged = df.withColumn("population", F.lit(name))
        rows = tagged if rows is None else rows.unionByName(tagged)
    cov = coverage_exclusions(m.coverage_spans)
    j = rows.join(cov, "member_id", "left")
    covered = F.col("covered_to").isNotNull() & (F.col("covered_to") > F.col("term_ts"))
    never_eligible = ~covered & ~F.coalesce(F.col("ever_eligible"), F.lit(False))
    return j.groupBy("population").agg(
        F.count("*").alias("found"), F.sum(covered.cast("long")).alias("still_covered"),
        F.sum(never_eligible.cast("long")).alias("never_eligible"),
        F.sum((~covered & ~never_eligible).cast("long")).alias("kept"))


def letter_run_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return letter_run_summary(Membership.from_folder(spark, folder))
