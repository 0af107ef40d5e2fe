"""Keyed merges as pure ``(target, batch) -> DataFrame`` functions.

Plain Parquet has no ``MERGE``, so a merge computes the new table and the
caller writes it to a new location (or overwrites touched partitions from a
checkpointed result).  Both merges are idempotent: applying the same batch
twice gives the same table.

* ``upsert``: batch rows replace target rows with the same key; newest wins.
* ``replace_groups``: every group key in the batch loses all its target rows
  and gets the batch's rows instead, so removals propagate.

Newest-per-key is a ``max_by`` aggregate, which combines map-side, so a key
holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (copies collapse)."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``; a row replaces another when not older.

    Within the batch the greatest ``order`` wins.  A batch row older than the
    target row of its key is ignored, so replaying an old batch changes nothing.
    ``target`` holds one row per key.
    """
    incoming = latest_per_key(batch.select(*target.columns), keys, order)
    target_age = target.select(*keys, F.col(order).alias("_target_at"))
    winners = (
        incoming.join(target_age, keys, "left")
        .where(F.col("_target_at").isNull() | (F.col(order) >= F.col("_target_at")))
        .select(*target.columns)
    )
    kept_old = target.join(winners.select(*keys), keys, "left_anti")
    return kept_old.unionByName(winners)


def latest_group_rows(batch: DataFrame, group: list[str], order: str, row_keys: list[str], tasks: int | None = None) -> DataFrame:
    """Per group, the batch rows at the group's greatest ``order``, one per row key.

    The per-group maximum is a pre-aggregated ``groupBy`` joined back on the
    group key and the order value, which spreads a hot group's loads across
    partitions.  Copies are dropped by the same columns and the row keys, so the
    join's partitions serve for that too and whole rows are shuffled only once.
    ``tasks`` says over how many tasks; without it, Spark's settings decide.
    """
    newest = batch.groupBy(*group).agg(F.max(order).alias(order))
    dealt = batch.repartition(tasks, *group, order) if tasks else batch
    rows = dealt.join(newest, [*group, order], "inner")
    return rows.dropDuplicates([*group, order, *row_keys]).select(*batch.columns)


#: Where rows that are merged in one pass come from; WANTED rows only name a group.
STORED, FETCHED, WANTED = 0, 1, 2


def newest_together(rows: DataFrame, group: str, order: str, row_keys: list[str], origin: str,
                    only_wanted: bool = False, refreshed: bool = False) -> DataFrame:
    """Per group, the rows of its newest load, one per row key, in order of the keys.

    ``origin`` tells where each row comes from.  With ``only_wanted``, fetched rows count in
    groups that a WANTED row names; with ``refreshed``, such groups lose their stored rows if
    none were fetched.  Where ``rows`` are partitioned by ``group`` already, all of this takes
    one sort and no shuffle.
    """
    ordered = Window.partitionBy(group).orderBy(F.col(order).desc_nulls_last(), *row_keys, F.col(origin).desc())
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    if only_wanted:
        named, fetched = F.max(F.col(origin) == WANTED).over(whole), F.max(F.col(origin) == FETCHED).over(whole)
        counts = F.when(F.col(origin) == FETCHED, named).when(F.col(origin) == STORED, ~named | fetched if refreshed else F.lit(True))
        rows = rows.withColumn("_counts", F.coalesce(counts, F.lit(False))).where("_counts").drop("_counts")
    copy = F.lit(True)
    for c in (order, *row_keys):
        copy = copy & F.lag(F.struct(c)).over(ordered).eqNullSafe(F.struct(c))
    marked = rows.withColumns({"_newest": F.max(order).over(whole), "_copy": copy})
    return marked.where((F.col(order) == F.col("_newest")) & ~F.col("_copy")).drop("_newest", "_copy", origin)


def replace_groups(
    target: DataFrame,
    batch: DataFrame,
    group: list[str],
    order: str,
    row_keys: list[str],
    refreshed: DataFrame | None = None,
) -> DataFrame:
    """Replace each batch group's target rows with its newest batch rows.

    ``target`` holds one load per group.  A group absent from the batch keeps its
    rows; one whose newest load in the batch is older than the target's keeps them
    too; rows of the same load add up, so a load may arrive in several batches.
    ``refreshed`` optionally lists group keys that were fetched: those that brought
    no rows lose their stale ones.
    """
    incoming = batch.select(*target.columns)
    merged = latest_group_rows(target.unionByName(incoming), group, order, row_keys)
    if refreshed is None:
        return merged
    silent = refreshed.select(*group).join(incoming.select(*group), group, "left_anti")
    return merged.join(silent, group, "left_anti")
