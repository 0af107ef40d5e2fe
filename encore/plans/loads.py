"""Load plans: catalogue snapshots, cursor refreshes and user/attendance loads.

A snapshot replaces a whole catalog table.  Other loads select what is new among the
landed rows and merge it into keyed tables (``encore.plans.keyed``), where it costs
what it changes; only then they store their cursor, so a failed run never advances a mark
past rows it did not commit.  Cursors live in their own append-only table, apart
from the sweep log, so a sweep never moves the daily cursor.

In these plans the "fetch" of a user's attendance history is its current
attendance among the landed rows (``encore.sources.fetch`` does the live
fan-out and lands rows of the same shape).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import concert
from encore.operators import attendance, keys, merge
from encore.operators.joins import materialize
from encore.plans import sinks
from encore.plans.keyed import Change, KeyedTables
from encore.sources.responses import last_complete_run, records_of
from encore.sources.tables import check_readable, read_table, schema_of

CURSOR_SCHEMA = T.StructType([
    T.StructField("cursor_name", T.StringType()),
    T.StructField("mark", T.StringType()),
    T.StructField("stored_at", T.TimestampType()),
])


@dataclass
class Store:
    """Where loads keep their tables: a catalog database over a folder, and keyed tables in it.

    A later session that is given the same folder finds the keyed tables again.
    """

    spark: SparkSession
    database: str
    location: str

    def __post_init__(self):
        sinks.ensure_database(self.spark, self.database, self.location)
        self.keyed = KeyedTables(self.spark, self.folder("_keyed"))

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def folder(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}"

    def exists(self, table: str) -> bool:
        return self.keyed.exists(table) or self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        return self.keyed.read(table) if self.keyed.exists(table) else self.spark.table(self.name(table))

    def replace(self, table: str, df: DataFrame) -> None:
        sinks.replace_table(df, self.name(table), self.folder(table))

    # Cursors: an append-only log of stored marks; the newest row is current.
    def load_cursor(self, cursor: str) -> str | None:
        path = self.folder("_cursors")
        try:
            log = self.spark.read.schema(CURSOR_SCHEMA).parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = log.where(F.col("cursor_name") == cursor).orderBy(F.col("stored_at").desc()).limit(1).collect()
        return row[0]["mark"] if row else None

    def store_cursor(self, cursor: str, mark: str | None, now: dt.datetime) -> None:
        if mark is None:
            return
        row = self.spark.createDataFrame([(cursor, str(mark), now)], CURSOR_SCHEMA)
        sinks.append_rows(row.coalesce(1), self.folder("_cursors"))


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def edit_time(column: str) -> Column:
    """The text time in ``column``, read as UTC whatever the session's time zone."""
    return F.try_to_timestamp(F.concat(F.col(column), F.lit(" Z")), F.lit("yyyy-MM-dd HH:mm:ss X"))


def as_utc(time: dt.datetime) -> dt.datetime:
    """A time without a zone is taken as UTC."""
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def snapshot_load(spark: SparkSession, root: str, store: Store, tables: list[str] | None = None,
                  limit: int | None = None) -> DataFrame:
    """Replace each target table with its landed snapshot; ``limit`` caps rows per table.

    Every snapshot is checked for readability (file footers only) before any
    target is replaced, so an unreadable snapshot fails the job with all
    targets untouched.  A limit is applied to the read itself, before any
    cursor, and the partial snapshot still replaces the whole table.
    Returns ``(table_name, row_count)`` counted from the published tables.
    """
    tables = tables or concert.CATALOGUE_TABLES
    for t in tables:
        check_readable(spark, root, t)
    landed = {t: read_table(spark, root, t) for t in tables}
    sinks.replace_tables({store.name(t): (df.limit(limit) if limit else df, store.folder(t)) for t, df in landed.items()})
    parts = [store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def edited_after(shows: DataFrame, mark: dt.datetime, column: str = "updated_at") -> DataFrame:
    """Rows whose text edit time, read as UTC, is strictly later than ``mark``."""
    return shows.where(edit_time(column) > F.lit(as_utc(mark)))


def cursor_refresh(store: Store, source: DataFrame, table: str, key: str, mark: dt.datetime,
                   cursor: str, column: str = "updated_at", now: dt.datetime | None = None) -> DataFrame:
    """Merge rows edited after ``mark`` into ``table`` by ``key``, then store the next mark.

    Returns the selected rows.  The next mark is the greatest selected edit
    time, or ``mark`` when nothing was selected; it is stored only after the
    merged table has been published.  Re-running with the same mark merges
    the same rows into the same table and changes nothing.
    """
    selected = materialize(edited_after(source, mark, column))

    def newest_edit(current: DataFrame, batch: DataFrame) -> DataFrame:
        timed = [df.withColumn("_at", edit_time(column)) for df in (current, batch)]
        return merge.upsert(*timed, [key], "_at").drop("_at")

    store.keyed.merge({table: Change(selected, key, newest_edit)})
    newest = selected.agg(F.unix_seconds(F.max(edit_time(column)))).first()[0]
    reached = as_utc(mark) if newest is None else dt.datetime.fromtimestamp(newest, dt.timezone.utc)
    store.store_cursor(cursor, reached.replace(tzinfo=None).isoformat(sep=" "), now or utc_now())
    return selected


def _newest_change(batch: DataFrame, row_keys: list[str], wanted: DataFrame | None, refreshed: bool, where: dict) -> Change:
    def together(current: DataFrame, rows: DataFrame) -> DataFrame:
        both = current.withColumn("_origin", F.lit(merge.STORED)).unionByName(
            rows.select(*current.columns).withColumn("_origin", F.lit(merge.FETCHED)))
        if wanted is None:
            return both
        return both.unionByName(wanted.select("uid", F.lit(merge.WANTED).alias("_origin")), allowMissingColumns=True)

    def settled(rows: DataFrame) -> DataFrame:
        return merge.newest_together(rows, "uid", "loaded_at", row_keys, "_origin", wanted is not None, refreshed)

    return Change(batch, "uid", together, settle=settled, keys=wanted, **where)


def user_change(batch: DataFrame, wanted: DataFrame | None = None, **where) -> Change:
    """Upsert users by uid, the newest listing winning; with ``wanted``, only those."""
    return _newest_change(batch, [], wanted, False, where)


def attendance_change(batch: DataFrame, wanted: DataFrame | None = None, refreshed: bool = False, **where) -> Change:
    """Replace the attendance of each user in ``batch`` by its newest fetch, one row per show.

    With ``wanted``, only that of those users; with ``refreshed``, those without a fetch lose theirs.
    """
    return _newest_change(batch, ["showid"], wanted, refreshed, where)


def user_load(store: Store, users: DataFrame, attendance_rows: DataFrame, wanted: DataFrame,
              refreshed: bool = False) -> None:
    """Upsert the ``wanted`` users and replace their attendance groups, both at once.

    With ``refreshed`` the wanted uids that returned nothing lose their stale
    rows; by default such rows are kept.
    """
    low, high = wanted.agg(F.min("uid"), F.max("uid")).first()
    if low is None:
        return
    # Only the range is filtered here: which users are wanted is settled where their rows come together.
    listed, fetched = (attendance.with_numeric_uid(df).where(F.col("uid").between(low, high)) for df in (users, attendance_rows))
    store.keyed.merge({"users": user_change(listed, wanted), "user_attendance": attendance_change(fetched, wanted, refreshed)})


def loaded_attendance(store: Store, attendance_rows: DataFrame) -> DataFrame:
    """The attendance table of ``store``; before anything was loaded, no rows."""
    like = attendance.with_numeric_uid(attendance_rows)
    return store.read("user_attendance").select(*like.columns) if store.exists("user_attendance") else like.limit(0)


def daily_user_load(store: Store, users: DataFrame, attendance_rows: DataFrame, now: dt.datetime | None = None,
                    cursor: str = "daily_uid", first_mark: int | None = None) -> DataFrame:
    """Load users above the stored uid cursor and advance the cursor after the writes.

    On a first run (no stored cursor) every uid ``>= 0`` counts unless
    ``first_mark`` is given.  Existing users are not refetched.  Returns the
    attendance of the users beyond the cursor, as the table has it then.
    """
    stored = store.load_cursor(cursor)
    mark = int(stored) if stored is not None else first_mark
    selected = materialize(keys.cursor_filter(keys.key_list(users), mark))
    user_load(store, users, attendance_rows, selected.select("uid"))
    store.store_cursor(cursor, keys.next_mark(selected, mark), now or utc_now())
    return loaded_attendance(store, attendance_rows).where(F.col("uid") >= 0 if mark is None else F.col("uid") > mark)


def full_resync(store: Store, users: DataFrame, attendance_rows: DataFrame) -> DataFrame:
    """Refetch every user's attendance in one run; the daily cursor is not touched.

    Returns the attendance table after the run.
    """
    user_load(store, users, attendance_rows, materialize(keys.key_list(users)))
    return loaded_attendance(store, attendance_rows)


def fetched_snapshot_load(store: Store, responses: DataFrame, tables: list[str]) -> DataFrame:
    """Replace ``tables`` together from the last day on which each has a good response.

    Records become text columns beside ``record_index``, their place in the response.  If no
    day is complete, the tables stay as they are.  Returns one row per record and column.
    """
    final = last_complete_run(responses, tables)
    rows = {t: records_of(responses, i, schema_of(t).fieldNames()) for t, i in final.items()}
    sinks.replace_tables({store.name(t): (df, store.folder(t)) for t, df in rows.items()})
    out = store.spark.createDataFrame([], "table_name string, record_index int, column_name string, value string")
    for table in filter(store.exists, tables):
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in schema_of(table).fieldNames()])
        out = out.unionByName(store.read(table).select(F.lit(table).alias("table_name"), "record_index", F.inline(cells)))
    return out
