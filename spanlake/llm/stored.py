"""Results kept in the shared checkpoint folder, so that later steps start from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanlake.session import checkpoint_root


def ensure_checkpoints(spark: SparkSession) -> None:
    """Use the folder named by ``spark.checkpoint.dir``, which must be set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and read back from the checkpoint folder."""
    ensure_checkpoints(df.sparkSession)
    return df.checkpoint()


def stored_by(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """``df`` dealt out by ``key`` and stored; later joins and groupings on ``key`` don't move its rows again.

    Adaptive execution hides how its result is dealt out, so it is off for this one job.
    """
    spark = df.sparkSession
    ensure_checkpoints(spark)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(partitions, key).checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
