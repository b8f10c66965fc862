"""Per-run step runtimes maintained while the step log streams in.

A streaming aggregation keeps each run's distinct (time, id, job) entries in
the state store, so re-sent rows add nothing.  For every run a micro-batch
touches, the entries are sorted by (log_ts, id) and the gaps are computed
with array functions: the gap to the next entry, and on the last entry the
span since the first.  A run's entries are bounded by its steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanlake.functions.timefns import clock_text, epoch_micros, from_epoch_micros


def step_runtime_updates(log_stream: DataFrame) -> DataFrame:
    """Runtime rows of every run touched by each micro-batch."""
    rows = log_stream.select("run_id", F.struct(epoch_micros("log_ts").alias("log_us"), "id", "job").alias("e"))
    runs = rows.groupBy("run_id").agg(F.array_sort(F.collect_set("e")).alias("entries"))
    n = F.size("entries")
    first = F.col("entries")[0]["log_us"]
    gaps = F.transform("entries", lambda e, i: F.when(
        i < n - 1, F.element_at("entries", i + 2)["log_us"] - e["log_us"]).otherwise(e["log_us"] - first))
    timed = runs.select("run_id", F.arrays_zip(F.col("entries").alias("e"), gaps.alias("gap")).alias("z"))
    return timed.select("run_id", F.explode("z").alias("z")).select(
        "run_id", F.col("z.e.id").alias("id"), F.col("z.e.job").alias("job"), F.col("z.e.log_us").alias("log_us"),
        F.col("z.gap").alias("runtime_us"))


def resolve(latest: DataFrame) -> DataFrame:
    """Final per-run runtimes from the newest versions."""
    return latest.select("id", "run_id", "job", from_epoch_micros("log_us").alias("log_ts"), "runtime_us",
                         clock_text("runtime_us").alias("runtime_text"))
