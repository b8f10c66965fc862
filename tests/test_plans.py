"""Physical plans stay on the JVM and never pair every row with every row."""

from __future__ import annotations

import pytest

from spanlake.plans import catalog, classifier, corpus, coverage, directory, drugfile, eligibility, membership, network, steplog

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]

EXTRA = {
    "step_runtimes": steplog.step_runtimes_job, "runtime_anomalies": steplog.runtime_anomalies_job,
    "approx_runtime_percentiles": steplog.approx_runtime_percentiles_job,
    "termination_letters": eligibility.termination_letters_job, "letter_run_summary": eligibility.letter_run_summary_job,
    "subscriber_networks": network.subscriber_networks_job,
    "approx_members_per_network": network.approx_members_per_network_job,
    "approx_distinct_referrers": catalog.approx_distinct_referrers_job,
    "unused_tables": corpus.unused_tables_job, "conform_to_contract": drugfile.conform_to_contract_job,
    "continuous_enrollment": coverage.continuous_enrollment_job, "dn_component": directory.dn_component_job,
    "valid_at_join": membership.valid_at_join_job,
}


def test_classifier_stages_are_jvm():
    stages = classifier.type_pipeline().getStages()
    assert all(type(s).__module__.startswith("pyspark.ml") for s in stages)
