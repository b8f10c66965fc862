"""Hand-worked termination-letter cases, run date 2024-06-15.

Every case uses one qualifying small Oregon group with the ORCN flag, no
letter history, and made-up members and events built here for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from spanlake.plans import eligibility as E

D = dt.datetime
OPEN = D(9999, 12, 31)
GROUPS = "group_key bigint, group_id string, group_name string, status string, group_term_ts timestamp_ntz"
ATTRS = "group_key bigint, element string, value string, eff_ts timestamp_ntz, term_ts timestamp_ntz, group_term_ts timestamp_ntz"
MEMBERS = ("member_id bigint, subscriber_id bigint, group_key bigint, relation string, birth_ts timestamp_ntz, "
           "last_name string, first_name string, source_id timestamp_ntz")
SPANS = ("row_id bigint, member_id bigint, group_key bigint, category string, eligible string, eff_ts timestamp_ntz, "
         "term_ts timestamp_ntz, created_ts timestamp_ntz, class_id string, plan_id string, product_id string")
EVENTS = ("row_id bigint, event_level string, subscriber_id bigint, member_id bigint, group_key bigint, event_type string, "
          "category string, reason string, family_ind string, eff_ts timestamp_ntz, entered_ts timestamp_ntz")
LETTERS = "letter_id string, member_id bigint, group_id string, created_ts timestamp_ntz, key_ts timestamp_ntz"

SUB, SPOUSE, CHILD = 10, 11, 12


def base_spans(member):
    return [(member * 10 + 1, member, 1, "M", "Y", D(2023, 1, 1), D(2024, 5, 31), D(2023, 1, 1), "C", "P", "PR"),
            (member * 10 + 2, member, 1, "M", "N", D(2024, 6, 1), OPEN, D(2024, 5, 1), "C", "P", "PR")]


def sub_event(row, etype, eff, entered, reason="VOLT", fam="A"):
    return (row, "S", SUB, None, 1, etype, "M", reason, fam, eff, entered)


def member_event(row, member, etype, eff, entered, reason="VOLT"):
    return (row, "M", SUB, member, 1, etype, "M", reason, None, eff, entered)


def run(spark, spans, events, letters=(), orcn_term=OPEN, members=None):
    groups = spark.createDataFrame([(1, "G1", "Group", "AC", OPEN)], GROUPS)
    attrs = spark.createDataFrame([(1, "GRSZ", "2 ", D(2020, 1, 1), OPEN, OPEN), (1, "CTST", "or", D(2020, 1, 1), OPEN, OPEN),
                                   (1, "ORCN", "Y", D(2020, 1, 1), orcn_term, OPEN)], ATTRS)
    members = members or [(SUB, SUB, 1, "M", D(1980, 1, 1), "SMITH", "ANN", D(2015, 1, 1)),
                          (SPOUSE, SUB, 1, "W", D(1981, 1, 1), "SMITH", "BOB", D(2015, 1, 2)),
                          (CHILD, SUB, 1, "D", D(1998, 6, 10), "SMITH", "CY", D(2015, 1, 3))]
    m = E.Membership(groups, attrs, spark.createDataFrame(members, MEMBERS), spark.createDataFrame(spans, SPANS),
                     spark.createDataFrame(events, EVENTS), spark.createDataFrame(list(letters), LETTERS))
    return sorted((r.member_id, r.term_ts) for r in E.termination_letters(m).collect())


T1_EVENTS = [sub_event(1, "SL", D(2023, 1, 1), D(2023, 1, 1)), sub_event(2, "TM", D(2024, 5, 31), D(2024, 6, 14, 10))]
T1_WANT = [(SUB, D(2024, 5, 31))]


def test_t1_subscriber_termination(spark):
    assert run(spark, base_spans(SUB), T1_EVENTS) == T1_WANT


def test_t2_still_covered_by_dental(spark):
    dental = (SUB * 10 + 3, SUB, 1, "D", "Y", D(2023, 1, 1), OPEN, D(2023, 1, 1), "C", "P", "DN")
    assert run(spark, base_spans(SUB) + [dental], T1_EVENTS) == []


@pytest.mark.parametrize("reason", ["DECD", None])
def test_t3_excluded_or_missing_reason(spark, reason):
    events = [T1_EVENTS[0], sub_event(2, "TM", D(2024, 5, 31), D(2024, 6, 14, 10), reason=reason)]
    assert run(spark, base_spans(SUB), events) == []


def test_t4_letter_already_sent(spark):
    letters = [("DMODM087", SUB, "G1 ", D(2024, 6, 14, 23), D(2024, 5, 31))]
    assert run(spark, base_spans(SUB), T1_EVENTS, letters) == []


def test_t5_same_day_terminations_collapse(spark):
    events = T1_EVENTS + [sub_event(3, "TM", D(2024, 6, 5), D(2024, 6, 14, 11))]
    assert run(spark, base_spans(SUB), events) == T1_WANT


def test_t6_no_selection(spark):
    assert run(spark, base_spans(SUB), T1_EVENTS[1:]) == []


def test_t7_never_eligible(spark):
    assert run(spark, base_spans(SUB)[1:], T1_EVENTS) == []


def test_t8_flag_expired(spark):
    assert run(spark, base_spans(SUB), T1_EVENTS, orcn_term=D(2024, 5, 31)) == []


T9_EVENTS = T1_EVENTS + [sub_event(4, "RI", D(2024, 3, 1), D(2024, 3, 1))]


def test_t9_reinstated(spark):
    assert run(spark, base_spans(SUB), T9_EVENTS) == []


def test_t10_reinstated_after_previous_termination(spark):
    events = T9_EVENTS + [sub_event(5, "TM", D(2024, 2, 1), D(2024, 2, 1))]
    assert run(spark, base_spans(SUB), events) == T1_WANT


T11_EVENTS = [member_event(6, SPOUSE, "SE", D(2024, 5, 31), D(2024, 6, 14))]


def test_t11_spouse_separation(spark):
    assert run(spark, base_spans(SPOUSE), T11_EVENTS) == [(SPOUSE, D(2024, 5, 31))]


def test_t12_subscriber_termination_wins(spark):
    events = T11_EVENTS + [sub_event(7, "TM", D(2024, 2, 1), D(2024, 2, 1), fam="A")]
    assert run(spark, base_spans(SPOUSE), events) == []


T13_SPANS = [(CHILD * 10 + 1, CHILD, 1, "M", "Y", D(2023, 1, 1), D(2024, 6, 30), D(2023, 1, 1), "C", "P", "PR")]
T13_EVENTS = [sub_event(1, "SL", D(2023, 1, 1), D(2023, 1, 1))]


def test_t13_dependant_ages_out(spark):
    assert run(spark, T13_SPANS, T13_EVENTS) == [(CHILD, D(2024, 6, 30))]


def test_t14_dependant_with_old_termination(spark):
    events = T13_EVENTS + [member_event(8, CHILD, "TM", D(2024, 1, 31), D(2024, 1, 5))]
    assert run(spark, T13_SPANS, events) == []
