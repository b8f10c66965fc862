"""Hand-worked results of small jobs and expressions, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from spanlake.functions.text import split_list
from spanlake.plans import corpus, directory, drugfile, network, steplog
from tests.test_audit_cases import ROOT, T0, obj, objects

D = dt.datetime
LOG = "id long, job string, run_id long, step string, status string, log_ts timestamp_ntz"


def log(spark, gaps):
    """One run whose steps take ``gaps`` seconds, in order."""
    ends = [D(2024, 3, 1)]
    for gap in gaps:
        ends.append(ends[-1] + dt.timedelta(seconds=gap))
    return spark.createDataFrame([(i, "load", 1, "copy ", "Start", t) for i, t in enumerate(ends)], LOG)


def test_run_labels_follow_daylight_saving(spark):
    rows = spark.createDataFrame([(i, "j", 1, "s", None, t) for i, t in enumerate([D(2024, 7, 1, 16, 5, 9), D(2024, 1, 1, 4, 59, 59)])], LOG)
    assert [r.run_label for r in steplog.run_label_rows(rows).orderBy("id").collect()] == ["2024-07-01 12:05:09 PM", "2023-12-31 11:59:59 PM"]


def test_lists_keep_empty_items(spark):
    row = spark.createDataFrame([("a, , b c,,", "", None)], "x string, y string, z string").select(*map(split_list, "xyz")).first()
    assert tuple(row) == (["a", "", "b c", "", ""], [""], None)


def test_folders_and_types(spark):
    types = ["SQL_SCALAR_FUNCTION", "SQL_STORED_PROCEDURE", "SEQUENCE_OBJECT", "USER_TABLE", "VIEW", "CHECK_CONSTRAINT", "SQL_TRIGGER", "SYNONYM"]
    df = spark.createDataFrame([(t,) for t in types], "t string").select(corpus.type_folder("t").alias("f"))
    assert [r.f for r in df.collect()] == ["Functions", "Stored Procedures", "Sequences", "Tables", "Views", "Tables", "Tables", None]
    df = spark.createDataFrame([("Views",), ("views",), ("User Defined Types",), (None,)], "t string").select(corpus.folder_type("t").alias("k"))
    assert [r.k for r in df.collect()] == ["VIEW", None, "TYPE", None]


def test_report_ids(spark):
    ids = spark.createDataFrame([("REPT_123",), ("ABC_007",), ("AB_123",), ("rept_123",), ("ABCDE_123",), (None,)], "report_id string")
    assert {r.report_id: (r.valid, r.token) for r in corpus.report_tokens(ids).collect()} == {
        "REPT_123": (True, "123"), "ABC_007": (True, "007"), "AB_123": (False, None), "rept_123": (False, None), "ABCDE_123": (False, None), None: (False, None)}


def test_first_address_of_a_dataset(spark):
    docs = spark.createDataFrame([('{"distribution": [{"downloadURL": "https://a.example/1"}, {"downloadURL": "https://a.example/2"}]}',), ('{"distribution": []}',), ("{broken",), (None,)], "json string")
    assert [r.u for r in docs.select(drugfile.first_download_url(docs).alias("u")).collect()] == ["https://a.example/1", None, None, None]


def test_tables_without_readers_or_code(spark):
    used, written = [(1, T0, None, None, None)], [(1, None, None, None, T0)]
    tables = objects(spark, [obj("Sales", "dbo", "read", "U", "USER_TABLE", usage=used), obj("Sales", "dbo", "written", "U ", "USER_TABLE", usage=written),
                             obj("Sales", "dbo", "idle", "U", "USER_TABLE"), obj("Sales", "dbo", "named", "U", "USER_TABLE"), obj("Sales", "Deleted", "gone", "U", "USER_TABLE")])
    files = spark.createDataFrame([(f"{ROOT}/SalesSLN.sqlproj", ""), (f"{ROOT}/dbo/Views/v.sql", "SELECT a FROM [$(Sales)].[dbo].[named] -- [$(Sales)].dbo.idle")], "path string, content string")
    assert {r.reference_table: r.any_update for r in corpus.unused_tables(tables, files).collect()} == {"written": "Y", "idle": "N"}


def test_objects_without_a_source_file(spark):
    found = objects(spark, [obj("Sales", "dbo", "V_One", "V", "VIEW"), obj("Sales", "dbo", "v_two", "V", "VIEW"), obj("Sales", "dbo", "ck_a", "C", "CHECK_CONSTRAINT"),
                            obj("Sales", "dbo", "ck_b", "C", "CHECK_CONSTRAINT"), obj("Sales", "dbo", "alias", "SN", "SYNONYM"), obj("Other", "dbo", "v_two", "V", "VIEW", project=None)])
    texts = {f"{ROOT}/dbo/Views/v_one.sql": "", f"{ROOT}/dbo/Tables/t.sql": "CONSTRAINT CK_A CHECK -- ck_b", f"{ROOT}/dbo/alias.sql": "", "SharedCode/SharedCode/dbo/Views/v_two.sql": ""}
    files = spark.createDataFrame([*texts.items()], "path string, content string")
    got = {(r.database_name, r.object_name): r.found_in_source_control for r in corpus.source_control_drift(found, files).collect()}
    assert got == {("Sales", "V_One"): "Y", ("Sales", "v_two"): "Y", ("Sales", "ck_a"): "Y", ("Sales", "ck_b"): "N", ("Sales", "alias"): "Y", ("Other", "v_two"): "Y"}


def test_slow_steps_and_percentiles(spark):
    slow = steplog.runtime_anomalies(log(spark, [10, 11, 9, 10, 12, 1000])).collect()
    assert {r.id for r in slow if r.slow} == {5} and {(r.history, r.median_s) for r in slow} == {(6, 10.0)}
    few = steplog.runtime_anomalies(log(spark, [1, 1, 1, 1000])).collect()
    assert not any(r.slow for r in few)
    row = steplog.approx_runtime_percentiles(log(spark, range(1, 101))).first()
    assert tuple(row) == ("load", 100, 50.0, 90.0, 99.0)


def test_networks_of_a_mixed_family(spark):
    rows = [(1, "A", "Ann", 10, "M", "HMO"), (1, "A", "Ann", 11, "W", "PPO"), (1, "A", "Ann", 12, "D", "PPO"), (2, None, None, 20, "D", "HMO")]
    people = spark.createDataFrame([(s, last, first, m, "x", "y", r, n) for s, last, first, m, r, n in rows],
                                   "subscriber_id long, subscriber_last_name string, subscriber_first_name string, member_id long, member_last_name string, "
                                   "member_first_name string, relation string, network string")
    got = [(r.subscriber_id, r.network) for r in network.subscriber_networks(people).collect()]
    assert got[0] == (2, "HMO") and set(got[1:]) == {(1, "HMO"), (1, "PPO")} and len(got) == 3
    assert {tuple(r) for r in network.subscriber_networks(people, True).select("subscriber_id", "network").collect()} == {(1, "HMO"), (2, "HMO")}


def test_runs_in_progress_per_hour(spark):
    times = {1: [D(2024, 1, 1, 8, 10), D(2024, 1, 1, 10)], 2: [D(2024, 1, 1, 8, 20), D(2024, 1, 1, 8, 30)], 3: [D(2024, 1, 1, 8, 30), D(2024, 1, 1, 8, 40)],
             4: [D(2024, 1, 1, 10)], 5: [D(2024, 1, 1, 13, 59, 59, 999999)]}
    rows = spark.createDataFrame([(10 * run + i, "j", run, "s", None, t) for run, ts in times.items() for i, t in enumerate(ts)], LOG)
    got = sorted((r.hour.hour, r.runs, r.peak, r.peak_ts) for r in steplog.run_concurrency(rows).collect())
    assert got == [(8, 3, 3, D(2024, 1, 1, 8, 30)), (9, 1, 1, D(2024, 1, 1, 9)), (10, 2, 2, D(2024, 1, 1, 10)), (13, 1, 1, times[5][0])]
    assert steplog.run_concurrency(rows.limit(0)).count() == 0


def test_rights_that_few_colleagues_hold(spark):
    rows = [("ann", 512, "CN=Ann\\\\, B,OU=Sales,DC=x", ["CN=All", "cn=all", "CN=Keys", None, ""]), ("bob", 514, "CN=Bob,OU=SALES,DC=x", ["CN=all"]),
            ("cy", 512, "CN=Cy,OU=Sales,DC=x", None), ("dan", 512, "CN=Dan", ["CN=Keys"]), ("svc", 512 | 65536, "CN=Svc,OU=Sales,DC=x", ["CN=Keys"])]
    users = spark.createDataFrame([(a, a, 805306368, f, dn.replace("\\\\", "\\"), g) for a, f, dn, g in rows],
                                  "account_name string, display_name string, account_type long, account_flags long, dn string, member_of array<string>")
    sales = "ou=sales,dc=x"
    assert sorted(tuple(r) for r in directory.access_review(users).collect()) == [
        ("ann", sales, "cn=all", False, 3, 2), ("ann", sales, "cn=keys", False, 3, 1), ("bob", sales, "cn=all", True, 3, 2), ("dan", "", "cn=keys", False, 1, 1)]
