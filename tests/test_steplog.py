from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spanlake.plans import reference_sql, steplog
from tests.sqlcheck import assert_same_bag, rows_of_spark, rows_of_sql

SCHEMA = "id bigint, job string, run_id bigint, step string, status string, log_ts timestamp_ntz"


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_gaps_and_last_row(spark):
    t = dt.datetime(2024, 3, 5, 18, 0, 0)
    log = _log(spark, [(1, "j", 1, "a", "Start", t),
                       (2, "j", 1, "b", "End", t + dt.timedelta(seconds=30)),
                       (3, "j", 1, "c", None, t + dt.timedelta(minutes=5))])
    got = [(r.id, r.runtime_us) for r in steplog.step_runtimes(log).collect()]
    assert got == [(1, 30_000_000), (2, 270_000_000), (3, 300_000_000)]


def test_wraps_at_24_hours(spark):
    t = dt.datetime(2024, 3, 5, 18, 0, 0)
    log = _log(spark, [(1, "j", 1, "a", "Start", t), (2, "j", 1, "b", "End", t + dt.timedelta(hours=25))])
    rows = steplog.step_runtimes(log).collect()
    assert [r.runtime_us for r in rows] == [90_000_000_000, 90_000_000_000]
    assert [r.runtime_text for r in rows] == ["01:00:00", "01:00:00"]


def test_lone_row_and_bucket_boundaries(spark):
    # Rows spread over many one-hour buckets, including empty ones, must chain like a global lead.
    t = dt.datetime(2024, 3, 5, 0, 0, 0)
    offsets = [0, 1, 3599, 3600, 3601, 30_000, 30_000, 90_000]
    log = _log(spark, [(i, "j", 1, "s", "Info", t + dt.timedelta(seconds=s)) for i, s in enumerate(offsets)])
    got = {r.id: r.runtime_us for r in steplog.step_runtimes(log).collect()}
    ts = [t + dt.timedelta(seconds=s) for s in offsets]
    for i in range(len(ts) - 1):
        assert got[i] == int((ts[i + 1] - ts[i]).total_seconds() * 1e6)
    assert got[len(ts) - 1] == 90_000 * 1_000_000
    lone = _log(spark, [(9, "j", 1, "s", "Info", t)])
    assert [r.runtime_us for r in steplog.step_runtimes(lone).collect()] == [0]


def test_half_up_rounding_edges(spark):
    log = _log(spark, [(1, "j", 1, "s", "x", dt.datetime(2024, 1, 1, 0, 0, 0, 500000)),
                       (2, "j", 1, "s", "x", dt.datetime(2024, 1, 1, 0, 0, 0, 499999))])
    got = {r.id: r.rounded for r in steplog.round_to_second_rows(log).collect()}
    assert got == {1: dt.datetime(2024, 1, 1, 0, 0, 1), 2: dt.datetime(2024, 1, 1, 0, 0, 0)}


def test_repeated_autumn_hour_keeps_both(spark):
    # 08:30 and 09:30 UTC on 2024-11-03 are both 01:30 in Los Angeles.
    log = _log(spark, [(1, "j", 1, "s", "x", dt.datetime(2024, 11, 3, 8, 30)),
                       (2, "j", 1, "s", "x", dt.datetime(2024, 11, 3, 9, 30))])
    got = steplog.local_window_filter(log, "2024-11-03 01:00:00", "2024-11-03 01:59:59").collect()
    assert sorted(r.id for r in got) == [1, 2]
    assert {r.local_ts for r in got} == {dt.datetime(2024, 11, 3, 1, 30)}


def test_step_runtimes_matches_sql(spark, sf001):
    got = rows_of_spark(steplog.step_runtimes_job(spark, sf001))
    want = rows_of_sql(sf001, reference_sql("step_runtimes"))
    assert len(got) > 100
    assert_same_bag(got, want, ordered=True)


def test_partitioned_gaps_sum_to_span(spark, sf001):
    from spanlake.sources.tables import read_table
    log = read_table(spark, sf001, "step_log")
    per_run = steplog.elapsed_runtime(log).join(log.select("id", "run_id"), "id") \
        .groupBy("run_id").agg(F.sum("elapsed_us").alias("total"))
    span = log.groupBy("run_id").agg(
        F.timestamp_diff("MICROSECOND", F.min("log_ts"), F.max("log_ts")).alias("span"))
    bad = per_run.join(span, "run_id", "right").filter(F.coalesce("total", F.lit(0)) != F.col("span"))
    assert bad.count() == 0


def test_runtime_trend_medians(spark, sf001):
    import math
    from collections import defaultdict
    from spanlake.sources.tables import read_table
    log = read_table(spark, sf001, "step_log")
    values = defaultdict(list)
    for r in steplog.run_gaps(log).collect():
        values[(r.job, r.step.strip(), r.log_ts.date())].append(r.gap_s)
    got = {(r.job, r.step, r.day): r for r in steplog.runtime_trend(log).collect()}
    assert got.keys() == values.keys()
    for k, v in values.items():
        v.sort()
        assert got[k].gaps == len(v) and got[k].max_s == v[-1]
        assert got[k].median_s == v[math.ceil(0.5 * len(v)) - 1]
