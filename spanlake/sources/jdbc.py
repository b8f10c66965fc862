"""Batched JDBC writes with declared column types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, column_types: Mapping[str, str],
               batchsize: int = 10_000, mode: str = "append", properties: Mapping[str, str] | None = None) -> None:
    """Write ``df`` to ``table`` at ``url`` in batches; the table is created with ``column_types``
    when missing.  Each task writes its own partition, so the number of partitions bounds the
    number of concurrent connections."""
    types = ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    writer = (df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
              .option("batchsize", str(batchsize)).option("createTableColumnTypes", types))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
