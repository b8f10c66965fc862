"""Scan named Parquet tables from a folder.

A folder holds one ``<name>.parquet`` per table.  Scans are lazy, so the
projections and filters a job applies reach the Parquet reader as pruned
columns and pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a folder."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, dir).coverage_spans``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
