"""Parent-key selection for fan-out loads: key lists, cursors and chunks.

Keys are user ids landed as text and compared as numbers, so ``9`` precedes
``10``.  Keys stay in DataFrames; only a cursor value or a chunk's bounds ever
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.casts import strict_int
from encore.operators.joins import materialize


def key_list(users: DataFrame, column: str = "uid") -> DataFrame:
    """Distinct keys as bigint; text that is not an integer fails the job."""
    return users.select(strict_int(column, column, "bigint").alias(column)).distinct()


def sorted_keys(users: DataFrame, column: str = "uid") -> DataFrame:
    """Distinct numeric keys in ascending order (a distributed range sort)."""
    return key_list(users, column).orderBy(column)


def cursor_filter(keys: DataFrame, mark: int | None, column: str = "uid") -> DataFrame:
    """Keys past the high-water mark, each with ``next_mark`` (the greatest selected key).

    With no stored mark every key ``>= 0`` counts; otherwise keys ``> mark``.
    The next mark is a scalar subquery, so no cross join and no driver round
    trip are needed; with nothing selected there are no rows and the caller
    keeps its mark.
    """
    k = F.col(column)
    picked = keys.where(k >= 0) if mark is None else keys.where(k > F.lit(mark))
    return picked.withColumn("next_mark", picked.select(F.max(column)).scalar())


def next_mark(selected: DataFrame, mark: int | None, column: str = "next_mark") -> int | None:
    """The mark to store after the load commits: the new maximum or the old mark."""
    row = selected.agg(F.max(column)).first()
    value = row[0] if row else None
    return mark if value is None else int(value)


def keyset_chunk(keys: DataFrame, watermark: int | None, size: int = 500, column: str = "uid") -> DataFrame:
    """The ``size`` smallest keys above ``watermark`` and whether that is the last chunk.

    Runs as a top-k of ``size + 1`` keys (each partition keeps its own top-k),
    so only ``size + 1`` keys are ranked in one place.  ``is_final`` is true
    when no more than ``size`` keys exceed the watermark.
    """
    if size <= 0:
        raise ValueError("chunk size must be positive")
    w = -1 if watermark is None else watermark
    top = keys.where(F.col(column) > F.lit(w)).orderBy(column).limit(size + 1)
    ranked = top.withColumn("_n", F.row_number().over(Window.orderBy(column)))
    total = F.max("_n").over(Window.partitionBy())
    return (
        ranked.withColumn("is_final", total <= F.lit(size))
        .where(F.col("_n") <= F.lit(size))
        .select(column, "is_final")
    )


def top_n(keys: DataFrame, n: int | None, column: str = "uid") -> DataFrame:
    """The ``n`` lowest keys in order; ``None`` or 0 means every key."""
    ordered = keys.orderBy(column)
    return ordered.limit(n) if n else ordered


def key_positions(keys: DataFrame, column: str = "uid") -> DataFrame:
    """Each distinct key with its 1-based position in ascending order.

    No global window: keys are range-partitioned and checkpointed (so the
    partitioning is fixed), numbered within each partition, and shifted by the
    row counts of the partitions before them.  The offsets table has one row
    per partition, so broadcasting it is bounded by the partition count.
    """
    ordered = materialize(keys.select(column).repartitionByRange(column))
    tagged = ordered.withColumn("_p", F.spark_partition_id())
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_p", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy("_p").orderBy(column))
    return (tagged.withColumn("_local", local).join(F.broadcast(offsets), "_p")
            .select(column, (F.col("_off") + F.col("_local")).cast("bigint").alias("position")))


def chunk_bounds(keys: DataFrame, watermark: int | None, size: int, column: str = "uid") -> DataFrame:
    """Every chunk of ``size`` consecutive keys above ``watermark``: index, first, last, count, final.

    One distributed pass gives the bounds of all remaining chunks; the result
    has one row per chunk.
    """
    if size <= 0:
        raise ValueError("chunk size must be positive")
    w = -1 if watermark is None else watermark
    pos = key_positions(keys.where(F.col(column) > F.lit(w)), column)
    chunks = pos.groupBy(F.floor((F.col("position") - 1) / F.lit(size)).cast("bigint").alias("chunk")).agg(
        F.min(column).alias("chunk_start"), F.max(column).alias("chunk_end"), F.count(F.lit(1)).alias("keys"),
    )
    last = F.max("chunk").over(Window.partitionBy())
    return chunks.withColumn("is_final", F.col("chunk") == last)
