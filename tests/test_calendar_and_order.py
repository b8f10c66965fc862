"""Hand-worked rows, all made up for the tests, for deployment waves, file changes, renewals and coverage that goes on too long."""

from __future__ import annotations

import datetime as dt

from spanlake.plans import catalog, corpus, coverage, drugfile, membership
from tests.test_audit_cases import OBJECTS
from tests.test_letter_cases import ATTRS, EVENTS, GROUPS, MEMBERS, OPEN, SPANS

D, T0 = dt.datetime, dt.datetime(2024, 1, 1)


def thing(number, name, needs=(), db="Sales", schema="dbo", kind="V", project="SalesSLN"):
    refs = [(None, None, None, n) if isinstance(n, str) else n for n in needs]
    return (db == "Sales" and 10 or 11, db, project, schema, number, name, kind, "VIEW", T0, T0, [], [], refs)


def test_waves_of_a_chain_a_cycle_and_what_stands_behind_it(spark):
    chain = [thing(i, f"c{i}", [f"C{i - 1}"] if i else []) for i in range(30)]
    rows = chain + [
        thing(100, "x", ["y"]), thing(101, "y", ["x"]), thing(102, "behind", ["x", "c0"]), thing(103, "further", ["behind"]),
        thing(104, "self", ["self", "missing"]), thing(105, "both", [(None, None, None, "twin"), (None, None, "DBO", "twin")]),
        thing(106, "twin"), thing(107, "twin", schema="rpt"), thing(108, "far", [("server", None, None, "c5"), (None, "sales", "dbo", "c5")]),
        thing(1, "other", [(None, "SALES", None, "c2")], db="Stock"), thing(109, "hidden", schema="sys"), thing(110, "queue", kind="SQ ")]
    got = {(r.database_name, r.object_name, r.schema_name): (r.needs, r.wave) for r in catalog.deployment_order(spark.createDataFrame(rows, OBJECTS)).collect()}
    assert len(got) == len(rows) - 2
    assert all(got["Sales", f"c{i}", "dbo"] == (min(i, 1), i + 1) for i in range(30))
    expected = {"x": (1, None), "y": (1, None), "behind": (2, None), "further": (1, None), "self": (0, 1), "both": (2, 2), "twin": (0, 1), "far": (1, 7)}
    assert {n: got["Sales", n, "dbo"] for n in expected} == expected and got["Stock", "other", "dbo"] == (1, 4)


def test_drug_changes_over_a_missing_quarter(spark):
    rows = [("2023", "4", "123", "Acme", "A"), ("2023", "4", "123", "Acme", None), ("2023", "4", "5", "Old", "X"), ("2024", "2", "00000000123", "Acme Inc", "A"),
            ("2024", "2", "00000000123", "Acme", "NA"), ("2024", "2", "7", "New", ""), ("2024", " 3 ", "5", "Old", "X"), ("2024", "3", "123", "Acme", None),
            (None, "3", "9", "no year", "X"), ("2024", "3", None, "no code", "X"), ("2024", "3", "NA", "no code", "X")]
    raw = spark.createDataFrame(rows, "year string, quarter string, ndc string, labeler_name string, unit_type string")
    got = sorted((r.year, r.quarter, int(r.ndc), r.column_name, r.old_values, r.new_values) for r in drugfile.drug_file_changes(raw).collect())
    code = "{:011d}".format
    assert got == [(2024, 2, 5, "ndc", [code(5)], []), (2024, 2, 7, "ndc", [], [code(7)]), (2024, 2, 123, "labeler_name", ["Acme"], ["Acme", "Acme Inc"]),
                   (2024, 3, 5, "ndc", [], [code(5)]), (2024, 3, 7, "ndc", [code(7)], []), (2024, 3, 123, "labeler_name", ["Acme", "Acme Inc"], ["Acme"]),
                   (2024, 3, 123, "unit_type", ["A"], [])]


def person(member, subscriber=None, relation="M", birth=D(1980, 1, 1), last="Smith ", first="ann", group=1):
    return (member, subscriber or member, group, relation, birth, last, first, T0)


def span(row, member, eff, term, category="M", eligible="Y", group=1):
    return (row, member, group, category, eligible, eff, term, T0, "C", "P", "PR")


def event(row, kind, eff, entered, subscriber=1, category="M", level="S"):
    return (row, level, subscriber, None, 1, kind, category, "VOLT", "A", eff, entered)


def test_days_covered_after_termination(spark):
    members = spark.createDataFrame([person(1), person(2, 1, "W"), person(3), person(4), person(5)], MEMBERS)
    spans = spark.createDataFrame([
        span(1, 1, D(2024, 1, 1), D(2024, 5, 10)), span(2, 1, D(2024, 5, 5), D(2024, 5, 12)), span(3, 1, D(2024, 5, 6), D(2024, 5, 7)),
        span(4, 1, D(2024, 6, 10, 8), OPEN, "m "), span(5, 1, D(2024, 5, 1), OPEN, "D"), span(6, 1, D(2024, 5, 1), OPEN, eligible="N"),
        span(7, 2, D(2024, 1, 1), OPEN), span(8, 3, D(2024, 1, 1), OPEN), span(9, 4, D(2024, 1, 1), D(2024, 5, 1)), span(10, 5, D(2024, 1, 1), OPEN, group=2)], SPANS)
    events = spark.createDataFrame([
        event(1, "TM", D(2024, 5, 1), D(2024, 5, 2)), event(1, "TM", D(2024, 5, 1), D(2024, 5, 2)), event(2, "SL", D(2023, 1, 1), D(2023, 1, 1)),
        event(3, "TM", D(2024, 5, 1), D(2024, 5, 2), 3), event(4, "RI", D(2024, 5, 1), D(2024, 5, 2), 3), event(5, "SE", D(2024, 5, 1), D(2024, 5, 2), 4),
        event(6, "TM", D(2024, 5, 1), D(2024, 5, 2), 5)], EVENTS)
    got = coverage.coverage_after_termination(members, spans, events).collect()
    # 2 to 12 May, then 11 to 15 June: the span that begins at eight o'clock holds from the next midnight on.
    assert [tuple(r) for r in got] == [(1, 1, 1, "M", D(2024, 5, 1), 16, dt.date(2024, 6, 15))]


def test_one_person_under_two_ids(spark):
    members = spark.createDataFrame([person(1), person(2, 9, last="SMITH", first="Ann "), person(3, first="Ánn"), person(4, first=" "), person(5, birth=None),
                                     person(6, birth=D(1980, 1, 2)), person(7)], MEMBERS)
    spans = spark.createDataFrame([span(i, i, D(2024, 1, 1), OPEN) for i in range(1, 7)] + [span(8, 1, D(2024, 1, 1), OPEN, "D"), span(9, 1, D(2024, 2, 1), OPEN, "D"),
                                                                                        span(10, 7, D(2024, 1, 1), D(2024, 6, 14))], SPANS)
    got = [tuple(r) for r in coverage.double_coverage(members, spans).collect()]
    assert got == [("SMITH", "ANN", dt.date(1980, 1, 1), "M", [1, 2], 2)]


def test_renewal_months(spark):
    groups = spark.createDataFrame([(i, f"G{i}", None, "TM " if i == 5 else "ac", D(2024, 1, 1) if i == 6 else OPEN) for i in range(1, 7)], GROUPS)
    rows = [(1, "2024-07-15", 2020), (1, "2025-02-30", 2020), (1, "2026-01-01", 2019), (2, "20240131", 2020), (2, "03/05/2024 ", 2020), (3, "soon", 2021), (3, "2024-07-01", 2020)]
    attrs = spark.createDataFrame([(g, "rnwl", v, D(y, 1, 1), OPEN, OPEN) for g, v, y in rows], ATTRS)
    spans = spark.createDataFrame([span(1, 1, D(2024, 1, 1), OPEN), span(2, 1, D(2024, 1, 1), OPEN, "D"), span(3, 2, D(2024, 1, 1), D(2024, 6, 15)),
                                   span(4, 3, D(2024, 1, 1), OPEN, eligible="N")], SPANS)
    got = {r.group_key: (r.renewal_month, r.members) for r in membership.renewal_calendar(groups, attrs, spans).collect()}
    assert got == {1: (dt.date(2024, 7, 1), 2), 2: (dt.date(2024, 3, 1), 0), 3: (None, 0), 4: (None, 0)}


def test_databases_that_hold_a_source_file(spark):
    objects = spark.createDataFrame([thing(1, "V_One"), thing(2, "v_one", db="Stock", project=None), thing(3, "v_two", db="Stock", project="StockSLN")], OBJECTS)
    paths = ["Sales_DB/SalesSLN/dbo/Views/v_one.sql", "sales_db/salessln/DBO/v_one.SQL", "SharedCode/SharedCode/dbo/Views/v_one.sql", "Sales_DB/SalesSLN/dbo/Views/v_two.sql",
             "Sales_DB/SalesSLN/bin/v_one.sql", "Sales_DB/SalesSLN/v_one.sql", "Other/SalesSLN/dbo/v_one.sql", "Sales_DB/SalesSLN/dbo/exclusionfolder/v_one.sql"]
    files = spark.createDataFrame([(p, "") for p in [*paths, paths[0]]], "path string, content string")
    got = {r.path: (r.root, r.schema_name, r.object_name, r.databases) for r in corpus.deployed_sources(files, objects).collect()}
    assert got == {paths[0]: ("Sales_DB/SalesSLN", "dbo", "v_one", 1), paths[1]: ("sales_db/salessln", "DBO", "v_one", 1),
                   paths[2]: ("SharedCode/SharedCode", "dbo", "v_one", 2), paths[3]: ("Sales_DB/SalesSLN", "dbo", "v_two", 0)}


def test_run_metadata_on_every_row(spark):
    rows = spark.createDataFrame([(1,), (1,), (None,)], "a int")
    got = corpus.stamp(rows, corpus.RunInfo("2024-02-03 04:05:06", "me", "dev")).collect()
    assert sorted(((r.a or 0), r.run_ts, r.run_by, r.branch) for r in got) == [(a, D(2024, 2, 3, 4, 5, 6), "me", "dev") for a in (0, 1, 1)]
