"""Prepare a document corpus for training, stage by stage.

Each stage takes (spark, docs, folder), works on all rows that the stage before kept, and returns a DataFrame, which is
written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanlake.llm import decontaminate, mixing, near_copies, quality, repeats
from spanlake.session import scratch_path
from spanlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, read_table(spark, folder, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies."""
    return near_copies.one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages that an earlier document holds."""
    return repeats.without_repeats(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark items."""
    return decontaminate.clean_documents(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with the number of times each is repeated."""
    return mixing.mixed(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_benchmarks),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; results of the stages stay in the shared checkpoint folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
