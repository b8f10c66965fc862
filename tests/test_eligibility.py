from __future__ import annotations

from spanlake.plans import eligibility as E
from tests.sqlcheck import assert_same_bag, rows_of_spark

def test_run_summary_adds_up(spark, sf001):
    m = E.Membership.from_folder(spark, sf001)
    summary = {r.population: r for r in E.letter_run_summary(m).collect()}
    assert set(summary) <= {"subscriber", "spouse", "dependant"} and summary
    assert all(r.found == r.still_covered + r.never_eligible + r.kept for r in summary.values())
    assert sum(r.kept for r in summary.values()) == E.termination_letters(m).count()
    assert summary["subscriber"].found == E.subscriber_terminations(m).count()


def test_termination_letters_job_uses_work_table(spark, sf001):
    got = rows_of_spark(E.termination_letters_job(spark, sf001))
    want = rows_of_spark(E.termination_letters(E.Membership.from_folder(spark, sf001)))
    assert want
    assert_same_bag(got, want)
