from __future__ import annotations

from pyspark.sql import functions as F

from spanlake.plans import classifier, corpus
from spanlake.sources.tables import read_table

TYPES = {"FUNCTION", "SEQUENCE", "PROCEDURE", "TABLE", "TYPE", "VIEW"}


def test_held_out_accuracy(spark, sf001):
    pred = classifier.object_type_classifier_job(spark, sf001)
    labels = classifier.labelled_files(corpus.corpus(read_table(spark, sf001, "sql_files"))).select("path", "label")
    j = pred.join(labels, "path")
    n = j.count()
    assert n == pred.count() > 0
    assert {r.predicted for r in pred.select("predicted").distinct().collect()} <= TYPES
    assert j.filter(F.col("label") == F.col("predicted")).count() >= 0.9 * n
