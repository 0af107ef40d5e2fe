"""Attendance analytics: who attended which shows, and what they saw.

Landed attendance holds one row per attended show per fetch of a user's whole
history.  *Current attendance* is, per user, the rows of that user's newest
fetch, one per show; a fetch that returned nothing leaves no trace, so older
rows stay current.

Attendance is the one large table ("tens or hundreds of millions of rows") and
show popularity is long-tailed, so every plan here pre-aggregates before it
shuffles and joins on keys that AQE can split when one show or user is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import concert
from encore.functions.casts import strict_int, utc_day
from encore.operators import joins
from encore.operators.merge import latest_group_rows
from encore.session import work_dir

RECORD_COLUMNS = ["uid", "showid", "username", "showdate", "venueid", "venue", "city", "state", "artist_name",
                  "loaded_at"]
#: A task sorts about so many landed rows, few enough to stay in its memory.
TASK_ROWS = 500_000


def current_attendance(attendance: DataFrame) -> DataFrame:
    """Per uid, its rows at its greatest ``loaded_at``, one per showid.

    The rows are counted first, so that more of them take more tasks, not larger ones: Spark
    joins small partitions by their compressed size, and these rows are many times larger in memory.
    """
    spark, tasks = attendance.sparkSession, -(-attendance.count() // TASK_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:
        tasks = None
    else:  # with fewer partitions than Spark's setting, the join would shuffle the rows again
        tasks = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return latest_group_rows(attendance, ["uid"], "loaded_at", ["showid"], tasks)


def with_numeric_uid(df: DataFrame) -> DataFrame:
    """Replace text ``uid`` by its bigint value; non-integer text fails the job."""
    return df.withColumn("uid", strict_int("uid", "uid", "bigint"))


def attendee_setlists(setlists: DataFrame, current: DataFrame) -> DataFrame:
    """Every raw setlist row beside each attendee of its show; unattended rows kept.

    Left join on equal ``showid`` and ``artist_name``.  Instead of one left
    join with the big, skewed attendance on the right (where Spark can neither
    broadcast the preserved side nor split the skewed one), it runs an inner
    join, which AQE splits on hot shows, plus the setlist rows whose key has
    no attendee, found by an anti join against the distinct attendance keys.
    The inner join looks attendees up in a hash table of the performances, the
    smaller side, so the whole attendance is not sorted and does not spill.  Both
    parts read the attendance from one file, so it is shuffled by user only once.
    """
    keys = ["showid", "artist_name"]
    left = setlists.select("showid", "showdate", "songid", "position", "set", "tourname", "tourwhen",
                           "artist_name", "song")
    right = current.select("uid", "username", "showid", "venueid", "venue", "city", "state", "artist_name")
    folder = work_dir(right.sparkSession, "current")
    right.write.parquet(folder)
    right = right.sparkSession.read.schema(right.schema).parquet(folder)
    matched = left.hint("shuffle_hash").join(right, keys, "inner")
    attended_keys = right.select(*keys).distinct()
    alone = left.join(attended_keys, keys, "left_anti")
    for c in ["uid", "username", "venueid", "venue", "city", "state"]:
        alone = alone.withColumn(c, F.lit(None).cast("string"))
    cols = ["showid", "showdate", "songid", "position", "set", "tourname", "tourwhen", "artist_name", "song",
            "uid", "username", "venueid", "venue", "city", "state"]
    return matched.select(*cols).unionByName(alone.select(*cols))


def show_attendance_counts(shows: DataFrame, current: DataFrame) -> DataFrame:
    """Attendees per show (0 when none); attendance for unknown shows is ignored.

    Current attendance has one row per (uid, showid), so a row count per show
    is its distinct-user count, and the count aggregates map-side.
    """
    counts = current.groupBy("showid").agg(F.count(F.lit(1)).alias("attendees"))
    out = shows.select("showid", F.try_to_date("showdate", "yyyy-MM-dd").alias("show_date"), "artist_name",
                       "venue").join(counts, "showid", "left")
    return out.withColumn("attendees", F.coalesce(F.col("attendees"), F.lit(0)).cast("bigint"))


def user_song_seen_counts(valid: DataFrame, current: DataFrame) -> DataFrame:
    """Per user and song: valid rows seen, distinct shows seen, last date seen.

    Valid rows are first reduced to one row per show with its songs, their row
    counts and the date, and attendance to one row per (user, show).  So what is
    shuffled by user is one row per attended show, and songs are only spread out
    where they are counted.  The join is a merge join: the shows of a long
    history are too many for the driver to collect and broadcast, which Spark
    would do on an estimate from compressed file sizes.
    """
    per_show_song = (
        valid.where(F.col("song_id").isNotNull())
        .groupBy("show_id", "song_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.max("show_date").alias("_date"))
        .groupBy("show_id")
        .agg(F.collect_list(F.struct("song_id", "_rows", "_date")).alias("_songs"))
    )
    seen = (
        with_numeric_uid(current)
        .select("uid", F.col("showid").try_cast("int").alias("show_id"))
        .where(F.col("show_id").isNotNull())
        .distinct()
    )
    joined = seen.join(per_show_song.hint("merge"), "show_id").repartition("uid").select("uid", F.inline("_songs"))
    return joined.groupBy("uid", "song_id").agg(
        F.sum("_rows").cast("bigint").alias("times_seen"),
        F.count(F.lit(1)).alias("shows_seen"),
        F.max("_date").alias("last_seen_date"),
    )


def user_show_history(current: DataFrame, artist: str = concert.HEADLINE_ARTIST) -> DataFrame:
    """Per user: shows attended, first and last show date, headline-artist shows."""
    d = F.try_to_date("showdate", "yyyy-MM-dd")
    return with_numeric_uid(current).groupBy("uid").agg(
        F.count(F.lit(1)).alias("shows"),
        F.min(d).alias("first_show_date"),
        F.max(d).alias("last_show_date"),
        F.sum(F.when(F.col("artist_name") == F.lit(artist), 1).otherwise(0)).cast("bigint").alias("headline_shows"),
    )


def attendance_changes(attendance: DataFrame) -> DataFrame:
    """Shows added and removed by each fetch, compared with the user's previous fetch.

    A fetch is one (uid, loaded_at); fetches are numbered per user.  After one
    shuffle by (uid, showid), a window over each show's fetch numbers finds
    the gaps: a show is *added* at a fetch when it was absent from the fetch
    before, and *removed* at the next fetch when it is absent there.  A
    (uid, showid) group holds at most one row per fetch of that user, and
    the fetch table (one row per fetch) is joined after a size check.
    """
    rows = with_numeric_uid(attendance).select("uid", "loaded_at", "showid", "showdate")
    fetches = rows.select("uid", "loaded_at").distinct()
    numbered = fetches.withColumn("_k", F.row_number().over(Window.partitionBy("uid").orderBy("loaded_at")))
    numbered = joins.materialize(numbered)
    present = (
        rows.join(numbered, ["uid", "loaded_at"])
        .repartition("uid", "showid")
        .dropDuplicates(["uid", "showid", "_k"])
    )
    w = Window.partitionBy("uid", "showid").orderBy("_k")
    marked = present.withColumns({"_prev": F.lag("_k").over(w), "_next": F.lead("_k").over(w)})
    added = marked.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("_k") - 1)).select(
        "uid", "loaded_at", "showid", F.lit("added").alias("change"), "showdate")
    gone = marked.where(F.col("_next").isNull() | (F.col("_next") != F.col("_k") + 1)).select(
        "uid", "showid", "showdate", (F.col("_k") + 1).alias("_k"))
    later = numbered.select("uid", "_k", F.col("loaded_at"))
    removed = gone.join(later, ["uid", "_k"]).select(
        "uid", "loaded_at", "showid", F.lit("removed").alias("change"), "showdate")
    return added.unionByName(removed)


def show_attendance_coverage(shows: DataFrame, current: DataFrame, users: DataFrame, sweep_log: DataFrame) -> DataFrame:
    """Attendees of each show beside the users synced since it, all users and the last full sync.

    Users are first counted by the UTC day of their last sync.  The window then runs over
    days, of which there are no more than the calendar has, not over users or shows.
    """
    counted = show_attendance_counts(shows, current).select("showid", "show_date", "attendees")
    synced = with_numeric_uid(users).groupBy("uid").agg(F.max("loaded_at").alias("at"))
    per_day = synced.groupBy(utc_day("at").alias("show_date")).agg(F.count(F.lit(1)).alias("n"))
    days = per_day.unionByName(counted.select("show_date", F.lit(0).cast("bigint").alias("n")).distinct())
    days = days.where("show_date IS NOT NULL").groupBy("show_date").agg(F.sum("n").alias("n"))
    later = Window.orderBy(F.col("show_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    since = days.select("show_date", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("users_synced_since"))
    totals = per_day.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("users_total"))
    full = sweep_log.agg(F.max(F.when(F.col("sweep_completed"), F.col("recorded_at"))).alias("last_full_synced_at"))
    # Both are one row by construction.
    return counted.join(since, "show_date", "left").join(F.broadcast(totals)).join(F.broadcast(full)).select(
        "showid", "show_date", "attendees", "users_synced_since", "users_total", "last_full_synced_at")
