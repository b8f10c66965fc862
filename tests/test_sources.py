"""Files written by the tests themselves (made-up contents)."""

from __future__ import annotations

import datetime as dt
import os

from spanlake.plans import steplog
from spanlake.sources.publish import PublishedTable
from spanlake.sources.sourcefiles import read_source_tree


def test_source_tree_keeps_hidden_folders_and_empty_files(spark, scratch):
    root = os.path.join(scratch, "tree")
    files = {"P_DB/P/dbo/Tables/t.sql": "﻿CREATE TABLE t\r\n", "P_DB/P/_hidden/x.sql": "x",
             "P_DB/P/.dot/y.SQL": "y", "P_DB/P/empty.sql": "", "P_DB/P/P.sqlproj": "<Project/>",
             "P_DB/P/_hid.sql": "hidden", "P_DB/P/.dot.sql": "dot", "P_DB/P/[b]/in {x}.sql": "brackets", "_all/.deep/[c]/_e é%20.sql": "deep",
             "P_DB/P/_none.sql": "", "P_DB/P/notes.txt": "skip me"}
    for rel, text in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(text.encode("utf-8"))
    with open(os.path.join(root, "P_DB/P/wide.sql"), "wb") as fh:
        fh.write("﻿wide".encode("utf-16-le"))
    got = {r.path: r.content for r in read_source_tree(spark, root).collect()}
    assert got == {"P_DB/P/dbo/Tables/t.sql": "CREATE TABLE t\r\n", "P_DB/P/_hidden/x.sql": "x",
                   "P_DB/P/.dot/y.SQL": "y", "P_DB/P/empty.sql": "", "P_DB/P/P.sqlproj": "<Project/>",
                   "P_DB/P/_hid.sql": "hidden", "P_DB/P/.dot.sql": "dot", "P_DB/P/[b]/in {x}.sql": "brackets",
                   "_all/.deep/[c]/_e é%20.sql": "deep", "P_DB/P/_none.sql": "", "P_DB/P/wide.sql": "wide"}


def test_unreferenced_staged_version_is_invisible(spark, scratch):
    table = PublishedTable(spark, os.path.join(scratch, "t"))
    table.replace(spark.createDataFrame([(1,)], "a int"))
    # A writer that stopped after staging leaves a data folder that no commit names.
    spark.createDataFrame([(9,)], "a int").write.parquet(os.path.join(scratch, "t", "_data", "stopped"))
    assert [r.a for r in table.read().collect()] == [1]
    table.replace(spark.createDataFrame([(2,)], "a int"))
    assert [r.a for r in table.read().collect()] == [2]


def test_runtimes_partitioned_by_run(spark):
    t = dt.datetime(2024, 3, 5, 18, 0)
    log = spark.createDataFrame([(1, "j", 1, "a", "Start", t), (2, "j", 2, "a", "Start", t + dt.timedelta(seconds=5)),
                                 (3, "j", 1, "b", "End", t + dt.timedelta(seconds=10)),
                                 (4, "j", 2, "b", "End", t + dt.timedelta(seconds=50))],
                                "id bigint, job string, run_id bigint, step string, status string, log_ts timestamp_ntz")
    got = {r.id: r.runtime_us for r in steplog.step_runtimes(log, partition_by=["run_id"]).collect()}
    assert got == {1: 10_000_000, 3: 10_000_000, 2: 45_000_000, 4: 45_000_000}


def test_checked_spans_split_whole_table(spark, sf001, scratch):
    from spanlake.plans import coverage
    from spanlake.sources.tables import read_table
    spans, members = read_table(spark, sf001, "coverage_spans"), read_table(spark, sf001, "members")
    good, bad = coverage.load_checked_spans(spark, spans, members, f"{scratch}/curated", f"{scratch}/quarantine")
    assert good + bad == spans.count() and bad > 0
    assert PublishedTable(spark, f"{scratch}/curated").read().columns == spans.columns


def test_a_merge_writes_only_its_batch(spark, scratch):
    table = PublishedTable(spark, os.path.join(scratch, "merged"))
    state = {i: 0 for i in range(100)}
    table.replace(spark.createDataFrame(list(state.items()), "id int, v int"))
    for n in range(1, 12):
        batch = {i: n for i in range(n, n + 3)} | {100 + n: n}
        state |= batch
        assert table.merge(spark.createDataFrame([*batch.items()], "id int, v int"), ["id"], tag=str(n)) == 4
        assert table.merge(spark.createDataFrame([(0, 99)], "id int, v int"), ["id"], tag=str(n)) == 0
        assert {r.id: r.v for r in table.read().collect()} == state
    # The tenth merge found nine folders and wrote them as one first.
    assert len(table.current()["parts"]) < 6
    table.append(spark.createDataFrame([(1, -1)], "id int, v int"))
    assert sorted(r.v for r in table.read().filter("id = 1").collect()) == [-1, 1] and table.read().count() == len(state) + 1


def test_gaps_of_a_busy_hour_are_spread_over_tasks(spark):
    from spanlake.operators.sequence import in_ranges
    t = dt.datetime(2024, 3, 5, 18, 0)
    rows = [(i, t + dt.timedelta(milliseconds=(i * 7919) % 10_007 * 300), None if i % 2 else 1) for i in range(10_007)]
    log = spark.createDataFrame(rows, "id long, log_ts timestamp_ntz, run_id int")
    from spanlake.operators.sequence import with_next_time
    order = sorted((ts, i) for i, ts, _ in rows)
    following = {i: after[0] for (_, i), after in zip(order, order[1:])}
    assert {r.id: r.next_ts for r in with_next_time(log, "log_ts", "id").collect()} == following | {order[-1][1]: None}
    assert with_next_time(log, "log_ts", "id", ["run_id"]).filter("next_ts is null").count() == 2
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in in_ranges(log, ["log_ts", "id"]).groupBy("_range").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(sizes) == 8 and max(sizes) < 2500
