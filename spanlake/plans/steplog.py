"""Step runtimes and log analytics over a job step log.

The log has one row per logged step: ``id``, ``job``, ``run_id``, ``step``,
``status`` and a UTC zone-less ``log_ts``.  A step's runtime is the time to
the next logged row; the last row carries the whole span since the first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanlake.functions.codes import ts_lit
from spanlake.functions.timefns import clock_text, epoch_micros, from_epoch_micros, micros_between, round_to_second, run_label, to_local
from spanlake.operators.sequence import in_ranges, runtime_micros, with_next_time
from spanlake.sources.tables import read_table

WINDOW_START = "2024-03-01 00:00:00"
WINDOW_END = "2024-04-30 23:59:59"
LOG_ZONE = "America/Los_Angeles"


def local_seconds(ts: str, tz: str):
    """UTC ``ts`` as wall-clock time in ``tz``, rounded half-up to the second."""
    return round_to_second(to_local(ts, tz))


def in_local_window(log: DataFrame, start: str, end: str, tz: str, ts: str = "log_ts") -> DataFrame:
    """Rows whose UTC time, as rounded wall-clock time in ``tz``, lies in [start, end].

    A padded UTC range (zone offsets stay within a day) is applied first so
    the Parquet scan can skip row groups; the exact local test follows.
    """
    padded = (F.col(ts) >= F.date_sub(ts_lit(start), 1).cast("timestamp_ntz")) & \
             (F.col(ts) <= F.date_add(ts_lit(end), 2).cast("timestamp_ntz"))
    local = local_seconds(ts, tz)
    return log.filter(padded).filter(local.between(ts_lit(start), ts_lit(end)))


def step_runtimes(log: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                  tz: str = LOG_ZONE, partition_by: Sequence[str] = ()) -> DataFrame:
    """Runtime of each step inside a local wall-clock window.

    Rows are filtered first, then ordered by ``log_ts`` (ties by ``id``) per
    ``partition_by`` value (one global sequence by default).
    """
    kept = in_local_window(log, start, end, tz).select("id", "step", "status", "log_ts", *partition_by)
    timed = with_next_time(kept, "log_ts", "id", partition_by)
    runtime = runtime_micros("log_ts")
    return (timed.select("id", "step", "status",
                         round_to_second("log_ts").alias("log_ts_utc"),
                         runtime.alias("runtime_us"))
            .withColumn("runtime_text", clock_text("runtime_us"))
            .orderBy("id"))


def elapsed_runtime(log: DataFrame) -> DataFrame:
    """Within each run, the duration from each row to the next (rows with a next row only)."""
    timed = with_next_time(log.select("id", "run_id", "log_ts"), "log_ts", "id", ["run_id"])
    return (timed.filter(F.col("next_ts").isNotNull())
            .select("id", micros_between("log_ts", "next_ts").alias("elapsed_us"))
            .withColumn("wrapped", clock_text("elapsed_us")))


def run_gaps(log: DataFrame) -> DataFrame:
    """Gap in seconds from each row to the next row of its run; rows without a next row are dropped."""
    timed = with_next_time(log.select("id", "job", "run_id", "step", "log_ts"), "log_ts", "id", ["run_id"])
    return (timed.filter(F.col("next_ts").isNotNull())
            .withColumn("gap_s", micros_between("log_ts", "next_ts") / F.lit(1e6)))


def approx_runtime_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of step gaps per job."""
    pct = F.percentile_approx("gap_s", [0.5, 0.9, 0.99], accuracy)
    return (run_gaps(log).groupBy("job")
            .agg(F.count("*").alias("n_gaps"), pct.alias("_p"))
            .select("job", "n_gaps", F.col("_p")[0].alias("p50_s"), F.col("_p")[1].alias("p90_s"),
                    F.col("_p")[2].alias("p99_s")))


def runtime_anomalies(log: DataFrame, fence: float = 3.0, min_history: int = 5,
                      accuracy: int = 10_000) -> DataFrame:
    """Flag unusually slow steps.

    The normal duration of a (job, step) is learned from all of its gaps:
    the approximate quartiles give a robust far-out fence
    ``q3 + fence * (q3 - q1)``.  A step row is anomalous when its gap exceeds
    the fence and the (job, step) has at least ``min_history`` gaps.  The
    per-(job, step) profile is a partial aggregate joined back by key.
    """
    gaps = run_gaps(log).withColumn("step_key", F.trim(F.col("step")))
    q = F.percentile_approx("gap_s", [0.25, 0.5, 0.75], accuracy)
    profile = (gaps.groupBy("job", "step_key")
               .agg(F.count("*").alias("history"), q.alias("_q"))
               .select("job", "step_key", "history", F.col("_q")[1].alias("median_s"),
                       (F.col("_q")[2] + F.lit(fence) * (F.col("_q")[2] - F.col("_q")[0])).alias("threshold_s")))
    return (gaps.join(profile, ["job", "step_key"])
            .select("id", "job", "run_id", "step", F.col("gap_s").alias("runtime_s"), "median_s",
                    "threshold_s", "history",
                    ((F.col("history") >= min_history) & (F.col("gap_s") > F.col("threshold_s"))).alias("slow")))


def run_concurrency(log: DataFrame) -> DataFrame:
    """Per hour with a run in progress: how many runs were, the most at one instant, and the first such instant.

    A run lasts from its first to its last row.  Starts count up and ends count down in one time order, with a mark at every full hour;
    the order is cut into ranges of equal size, each range counts for itself, and the sums of the ranges before it are added.
    """
    runs = log.groupBy("run_id").agg(F.min("log_ts").alias("start"), F.max("log_ts").alias("end"))

    def moment(time, side: int, change: int):
        return F.struct(F.col(time).alias("at"), F.lit(side).alias("side"), F.lit(change).alias("change"))

    moves = runs.select("run_id", F.explode(F.array(moment("start", 0, 1), moment("end", 2, -1))).alias("m"))
    first, last = (F.date_trunc("HOUR", c(t)).cast("timestamp_ntz") for c, t in ((F.min, "start"), (F.max, "end")))
    hours = (runs.agg(first.alias("first"), last.alias("last")).filter("first IS NOT NULL")
             .select(F.lit(None).cast("long").alias("run_id"), F.explode(F.expr("sequence(first, last, INTERVAL 1 HOUR)")).alias("hour")))
    # At one instant starts come before the hour's mark, and ends after it.
    order = ["at", "side", "run_id"]
    ranged = in_ranges(moves.unionByName(hours.select("run_id", moment("hour", 1, 0).alias("m"))).select("run_id", "m.*"), order)
    before = F.sum("_sum").over(Window.orderBy("_range")) - F.col("_sum")
    offsets = ranged.groupBy("_range").agg(F.sum("change").alias("_sum")).select("_range", before.alias("_before"))
    so_far = F.sum("change").over(Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    counted = (ranged.withColumn("_so_far", so_far).join(offsets, "_range").filter("side < 2")
               .withColumn("running", F.col("_before") + F.col("_so_far"))
               .withColumn("hour", F.date_trunc("HOUR", "at").cast("timestamp_ntz")))
    later = (F.col("side") == 0) & (F.col("at") > F.col("hour"))
    most = F.max(F.struct("running", (-epoch_micros("at")).alias("back")))
    return (counted.groupBy("hour").agg((F.max(F.when(F.col("side") == 1, F.col("running"))) + F.count_if(later)).alias("runs"), most.alias("_most"))
            .filter("runs > 0").select("hour", "runs", F.col("_most.running").alias("peak"), from_epoch_micros(-F.col("_most.back")).alias("peak_ts")))


def run_concurrency_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_concurrency(read_table(spark, folder, "step_log"))


def to_local_time(log: DataFrame, tz: str = LOG_ZONE) -> DataFrame:
    """UTC log times as wall-clock time of ``tz`` and the UTC offset in minutes."""
    local = to_local("log_ts", tz)
    return log.select("id", local.alias("local_ts"),
                      (micros_between("log_ts", local) / F.lit(60_000_000)).cast("int").alias("utc_offset_min"))


def local_window_filter(log: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                        tz: str = LOG_ZONE) -> DataFrame:
    """Rows inside a local wall-clock window, with their rounded local time."""
    return in_local_window(log, start, end, tz).select("id", "log_ts", local_seconds("log_ts", tz).alias("local_ts"))


def round_to_second_rows(log: DataFrame) -> DataFrame:
    return log.select("id", round_to_second("log_ts").alias("rounded"))


def run_label_rows(log: DataFrame, tz: str = "America/New_York") -> DataFrame:
    return log.select("id", run_label("log_ts", tz).alias("run_label"))


# Jobs over a folder of tables.

def step_runtimes_job(spark: SparkSession, folder: str) -> DataFrame:
    return step_runtimes(read_table(spark, folder, "step_log"))


def elapsed_runtime_job(spark: SparkSession, folder: str) -> DataFrame:
    return elapsed_runtime(read_table(spark, folder, "step_log"))


def approx_runtime_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_runtime_percentiles(read_table(spark, folder, "step_log"))


def runtime_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return runtime_anomalies(read_table(spark, folder, "step_log"))


def to_local_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return to_local_time(read_table(spark, folder, "step_log"))


def local_window_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    return local_window_filter(read_table(spark, folder, "step_log"))


def round_to_second_job(spark: SparkSession, folder: str) -> DataFrame:
    return round_to_second_rows(read_table(spark, folder, "step_log"))


def run_label_job(spark: SparkSession, folder: str) -> DataFrame:
    return run_label_rows(read_table(spark, folder, "step_log"))


def run_runtimes(log: DataFrame) -> DataFrame:
    """Runtimes of every row within its run (no time window), as the streaming job maintains them."""
    timed = with_next_time(log.select("id", "run_id", "job", "log_ts"), "log_ts", "id", ["run_id"])
    return (timed.select("id", "run_id", "job", "log_ts", runtime_micros("log_ts").alias("runtime_us"))
            .withColumn("runtime_text", clock_text("runtime_us")))


def runtime_trend(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job, step and day: how many step gaps were logged, their approximate median and the
    longest, to show steps slowing down over time.  Medians come from mergeable sketches, so a
    busy job is summarised without gathering its gaps."""
    gaps = run_gaps(log).withColumn("step_key", F.trim("step")).withColumn("day", F.to_date("log_ts"))
    return gaps.groupBy("job", F.col("step_key").alias("step"), "day").agg(
        F.count("*").alias("gaps"), F.percentile_approx("gap_s", 0.5, accuracy).alias("median_s"),
        F.max("gap_s").alias("max_s"))


def runtime_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return runtime_trend(read_table(spark, folder, "step_log"))
