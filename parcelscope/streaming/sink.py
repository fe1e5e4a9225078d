"""Append-only micro-batch sink and its exactly-once-by-key reader."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (optionally transformed) micro-batch under ``batch_id=<n>``.

    A batch that is replayed after a stop gets a later ``attempt`` of its own, which the readers prefer."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.parquet(f"{path}/batch_id={batch_id}/attempt={time.time_ns()}")

    return write


def batches_after(spark: SparkSession, path: str, batch_id: int = -1) -> DataFrame:
    """Rows of the batches with a higher id, with their ``batch_id`` and ``attempt``."""
    df = spark.read.parquet(path)
    return df.withColumns({c: F.col(c).cast("long") for c in ("batch_id", "attempt")}).where(F.col("batch_id") > batch_id)


def newest_by_key(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the copy from the highest batch id and its last attempt."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"), F.desc("attempt"))
    return batches.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "batch_id", "attempt")


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Rows of an append-only batch folder, the newest copy of each key."""
    return newest_by_key(batches_after(spark, path), keys)


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the highest batch id's last attempt (for sinks that write a complete result every batch)."""
    df = spark.read.parquet(path)
    top = df.agg(F.max(F.struct("batch_id", "attempt")).alias("top")).select("top.*")
    return df.join(top, ["batch_id", "attempt"]).drop("batch_id", "attempt")
