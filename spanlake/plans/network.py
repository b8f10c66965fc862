"""Network reports: members newly on a network product, and subscriber network lists.

A network is assigned by an ordered list of rules; each names a set of
product ids, an optional plan-id prefix, and the label.  The first matching
rule gives the label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanlake.functions.codes import code, ts_lit
from spanlake.operators.keyed import latest_per_key
from spanlake.plans.membership import without_active_provider
from spanlake.sources.tables import Tables


@dataclass(frozen=True)
class NetworkRule:
    products: tuple[str, ...]
    label: str
    plan_prefix: str | None = None


# Product ids (and plan-id prefixes) that place coverage in a network, first match wins.
DEFAULT_RULES = (
    NetworkRule(("NWKHMO11",), "NWHMO"),
    NetworkRule(("NWKPPO12",), "NWPPO"),
    NetworkRule(("HMOSTD01",), "NWHMO_GRP", "NW"),
    NetworkRule(("PPOSTD02",), "NWPPO_GRP", "NW"),
)


def network_of(product_id, plan_id, rules=DEFAULT_RULES) -> Column:
    """Label of the first rule matching the normalised product and plan ids, else null."""
    product, plan = code(product_id), code(plan_id)
    expr = None
    for r in rules:
        test = product.isin([p.upper() for p in r.products])
        if r.plan_prefix:
            test = test & plan.startswith(r.plan_prefix.upper())
        expr = F.when(test, F.lit(r.label)) if expr is None else expr.when(test, F.lit(r.label))
    return expr.otherwise(F.lit(None).cast("string"))


def network_label(spans: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    return spans.select("row_id", network_of("product_id", "plan_id", rules).alias("network"))


def network_population(members: DataFrame, spans: DataFrame, assignments: DataFrame,
                       batch_ts: str = "2017-01-10 00:00:00", initial_load: bool = False,
                       rules=DEFAULT_RULES) -> DataFrame:
    """Members newly on a network product as of ``batch_ts`` with no real active primary provider.

    Current coverage is the member's newest (creation, term date, row id)
    eligible medical span holding the batch instant.  Unless this is an
    initial load, it must have been created 30 days before the batch and its
    (product, eligibility) must differ from the newest medical span that ended
    by the latest start of any current candidate.
    """
    batch = ts_lit(batch_ts)
    med = spans.filter(code("category") == "M").select(
        "row_id", "member_id", "eff_ts", "term_ts", "created_ts", "product_id", "plan_id",
        code("eligible").alias("elig"))
    cand = med.filter((F.col("elig") == "Y") & (F.col("eff_ts") <= batch) & (batch <= F.col("term_ts")))
    order = ["created_ts", "term_ts", "row_id"]
    cur = latest_per_key(cand, ["member_id"], order, ["product_id", "plan_id", "created_ts", "elig"])
    cur = cur.withColumn("network", network_of("product_id", "plan_id", rules)).filter(F.col("network").isNotNull())
    if not initial_load:
        reach = cand.groupBy("member_id").agg(F.max("eff_ts").alias("_reach"))
        prior = med.join(reach, "member_id").filter(F.col("term_ts") <= F.col("_reach"))
        prev = latest_per_key(prior, ["member_id"], order, ["product_id", "elig"]).select(
            "member_id", F.col("product_id").alias("p_product"), F.col("elig").alias("p_elig"))
        cur = cur.join(prev, "member_id", "left")
        differs = F.coalesce(F.concat(code("p_product"), "p_elig"), F.lit("")) != F.concat(code("product_id"), "elig")
        day = F.date_sub(F.to_date(batch), 30)
        cur = cur.filter((F.to_date("created_ts") == day) & differs)
    cur = cur.join(without_active_provider(cur.select("member_id"), assignments, batch_ts), "member_id", "left_semi")
    mem = members.select("member_id", "subscriber_id", F.col("last_name").alias("member_last_name"),
                         F.col("first_name").alias("member_first_name"), "relation")
    subs = (members.filter(code("relation") == "M")
            .groupBy("subscriber_id").agg(F.min(F.struct("member_id", "last_name", "first_name")).alias("_s"))
            .select("subscriber_id", F.col("_s.last_name").alias("subscriber_last_name"),
                    F.col("_s.first_name").alias("subscriber_first_name")))
    return (cur.select("member_id", "network").join(mem, "member_id").join(subs, "subscriber_id", "left")
            .select("subscriber_id", "subscriber_last_name", "subscriber_first_name", "member_id",
                    "member_last_name", "member_first_name", "relation", "network"))


def subscriber_networks(population: DataFrame, prefer_subscriber: bool = False) -> DataFrame:
    """Distinct (subscriber, network) list ordered by subscriber name, nulls first.

    With ``prefer_subscriber``, a subscriber whose own row is in the population
    contributes only that row's network.
    """
    pop = population
    if prefer_subscriber:
        own = (pop.filter(code("relation") == "M")
               .select("subscriber_id", F.col("network").alias("_own")).distinct())
        pop = (pop.join(own, "subscriber_id", "left")
               .filter(F.col("_own").isNull() | (code("relation") == "M")))
    return (pop.select("subscriber_id", F.col("subscriber_last_name").alias("last_name"),
                       F.col("subscriber_first_name").alias("first_name"), "network").distinct()
            .orderBy(F.col("last_name").asc_nulls_first(), F.col("first_name").asc_nulls_first()))


def approx_members_per_network(spans: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Distinct members ever eligible per network, and their spans.

    Spans are counted per (network, member) first, so a network with very many members is spread
    over them before its rows meet.
    """
    s = spans.filter((code("category") == "M") & (code("eligible") == "Y")).select(
        "member_id", network_of("product_id", "plan_id", rules).alias("network")).filter(F.col("network").isNotNull())
    each = s.groupBy("network", "member_id").agg(F.count("*").alias("_spans"))
    return each.groupBy("network").agg(F.count("member_id").alias("members"), F.sum("_spans").alias("spans"))


def network_population_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return network_population(t.members, t.coverage_spans, t.provider_assignments)


def subscriber_networks_job(spark: SparkSession, folder: str) -> DataFrame:
    return subscriber_networks(network_population_job(spark, folder))


def network_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return network_label(Tables(spark, folder).coverage_spans)


def approx_members_per_network_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_members_per_network(Tables(spark, folder).coverage_spans)


def provider_on(assignments: DataFrame, ts: str) -> DataFrame:
    """Each member's medical primary provider assignment holding ``ts`` (latest start, then row id)."""
    at = ts_lit(ts)
    mp = assignments.filter((code("pcp_type") == "MP") & (F.col("eff_ts") <= at) & (at <= F.col("term_ts")))
    return latest_per_key(mp, ["member_id"], ["eff_ts", "row_id"], ["provider_id"])


def provider_changes(assignments: DataFrame, before: str = "2016-12-31 00:00:00",
                     after: str = "2017-01-10 00:00:00") -> DataFrame:
    """Members whose medical primary provider (trimmed, upper-cased) on ``after`` differs from the
    one on ``before``, including members gaining or losing one, for provider-roster mailings."""
    b = provider_on(assignments, before).select("member_id", F.col("provider_id").alias("provider_before"))
    a = provider_on(assignments, after).select("member_id", F.col("provider_id").alias("provider_after"))
    j = b.join(a, "member_id", "full")
    return j.filter(~code("provider_before").eqNullSafe(code("provider_after")))


def provider_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    return provider_changes(Tables(spark, folder).provider_assignments)
