"""Exact copies, found by merging sorted runs of digests in rounds.

Each input partition first reduces its texts to one row per digest: a run.  Then runs meet
in rounds, a fixed number of neighbours at a time.  They are merged in order of their
digests, so rows of one digest follow each other, and the first of them stays with the
identifier to keep and the number of copies.  A text that fills a third of the table
therefore never sends more than one row per run to any task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Input partitions are numbered modulo this; ``FAN_IN`` runs meet in a round.
RUNS = 4096
FAN_IN = 16


def digests(docs: DataFrame, id_col: str, text: Column) -> DataFrame:
    """``id``, SHA-256 ``digest`` and a second fingerprint, ``proof``, of every text."""
    return docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                       F.struct(F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("hash")).alias("proof"))


def merged_runs(rows: DataFrame, keep: str = "largest") -> DataFrame:
    """One row per distinct text: ``digest``, ``proof``, ``keep_id`` and ``group_size``.

    In every round digests only meet if the second fingerprints agree too.
    """
    best, first = {"largest": (F.max, F.desc_nulls_last), "smallest": (F.min, F.asc_nulls_last)}[keep]
    run = (rows.groupBy((F.spark_partition_id() % RUNS).alias("run"), "digest", "proof")
           .agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    merged = Window.partitionBy("run", "digest", "proof").orderBy(first("keep_id"), "group_size")
    whole = merged.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = RUNS
    while left > 1:
        run = run.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        run = run.select("run", "digest", "proof", "keep_id", F.sum("group_size").over(whole).alias("group_size"),
                         F.row_number().over(merged).alias("place")).where("place = 1").drop("place")
        left = -(-left // FAN_IN)
    return run.drop("run")


def exact_copies(docs: DataFrame, keep: str = "largest", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Of rows with the same text the one with the ``keep`` ("largest" or "smallest") id stays.
    Null texts count as empty and are copies of each other and of empty texts.  Where an id
    repeats with the same text, each of its rows is reported, and kept if the id is.  An
    empty table gives no rows; other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = digests(docs, id_col, text)
    groups = merged_runs(rows, keep).filter("group_size > 1")
    found = rows.join(groups, ["digest", "proof"], "left")
    keep_id = F.coalesce("keep_id", "id")
    return found.select(F.col("id").alias(id_col), keep_id.alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        keep_id.eqNullSafe(F.col("id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
