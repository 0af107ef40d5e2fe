"""Sweep-log operators: status per sweep and the state a resumed sweep starts from.

The log has one row per committed chunk of a full attendance re-sync:
``(sweep_started_at, chunk_start_uid, chunk_end_uid, user_count,
sweep_completed, recorded_at)``.  A sweep that stopped and resumed keeps its
``sweep_started_at``, so it is one sweep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sweep_status(log: DataFrame) -> DataFrame:
    """Per sweep: chunks, users, watermark, completion and the last full sync so far.

    One aggregation per sweep; the running "last full sync" is a window over
    the per-sweep rows, whose number is the number of sweeps, not of users.
    """
    done = F.col("sweep_completed")
    per_sweep = log.groupBy("sweep_started_at").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.sum("user_count").cast("bigint").alias("users"),
        F.max("chunk_end_uid").alias("watermark_uid"),
        F.coalesce(F.bool_or(done), F.lit(False)).alias("completed"),
        F.max(F.when(done, F.col("recorded_at"))).alias("completed_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    )
    running = Window.orderBy("sweep_started_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_sweep.withColumn("last_full_sync_at", F.max("completed_at").over(running))


def next_run_state(log: DataFrame) -> DataFrame:
    """The one row from which the next sweep run starts, also for an empty log.

    The newest sweep is resumed if it has a watermark and no completed chunk; otherwise a
    fresh one starts (NULL start, watermark -1, no chunks).  The time of the last completed
    sweep is carried over in both cases.
    """
    status = sweep_status(log)
    state = status.agg(F.max_by(F.struct("sweep_started_at", "watermark_uid", F.col("chunks").alias("chunks_completed"), "completed"), "sweep_started_at").alias("s"),
                       F.max("completed_at").alias("last_sweep_completed_at"))
    is_open = F.coalesce(~F.col("s.completed") & F.col("s.watermark_uid").isNotNull(), F.lit(False))
    return state.select(F.when(is_open, F.col("s.sweep_started_at")).alias("sweep_started_at"),
                        F.when(is_open, F.col("s.watermark_uid")).otherwise(-1).cast("bigint").alias("watermark_uid"),
                        F.when(is_open, F.col("s.chunks_completed")).otherwise(0).cast("bigint").alias("chunks_completed"),
                        "last_sweep_completed_at")
