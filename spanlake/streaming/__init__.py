"""Structured Streaming versions of the log, coverage and lint jobs.

Stateful streams emit, per micro-batch, the updated rows of the keys the
batch touched; ``versioned_sink`` writes each batch to its own folder named
by the batch id (a replayed batch overwrites its own folder, so output is
exactly once), and ``latest_versions`` reads the sink back as one row per
key, the newest batch winning.  Late rows therefore only add a newer
version of the rows they change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spanlake.operators.keyed import latest_per_key

# Keyed state lives on the executors' disks within a fixed amount of memory, as it grows with the
# number of keys and would outgrow their heaps.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def latest_versions(spark: SparkSession, sink: str, keys: Sequence[str], version: str = "version",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """The newest version of every key in an append-only versioned sink."""
    rows = spark.read.parquet(sink)
    payload = [c for c in (columns or rows.columns) if c not in keys and c != version]
    return latest_per_key(rows, keys, [version], payload).select(*keys, *payload)


def versioned_sink(updates: DataFrame, sink: str):
    """A stream writer appending each micro-batch's updated rows under ``sink/version=<batch id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/version={batch_id}")

    return updates.writeStream.outputMode("update").foreachBatch(write)


def run_available(query_builder, checkpoint: str) -> None:
    """Process everything available now (in source order) and stop.

    A stream keeps the settings of its start, so the session gets its own back at once.
    """
    conf = SparkSession.active().conf
    before = {key: conf.get(key, None) for key in STATE_SETTINGS}
    try:
        for key, value in STATE_SETTINGS.items():
            conf.set(key, value)
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
