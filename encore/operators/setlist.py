"""Recency and slot analytics over ordered lists (concert setlists).

The input is staged setlist rows: one performance of a song (item) in a set
(segment) at a position of a show (session) on a date.  The operators answer:

* which dates count and how many distinct later dates each has (``date_gap``)
* which row opened a show, a second set or an encore (``slot_flags``)
* in which era each date falls (``era_assignment``)
* per song, when it was first and last played and how long ago
  (``song_last_played``), and the same per slot (``song_slot_stats``)

Plans are built so that every shuffle is keyed and pre-aggregated.  The only
unpartitioned step is ranking the distinct dates, whose count is bounded by
the number of calendar days, and small date lookups are broadcast only after
a row count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore import concert
from encore.operators import joins

STAGED_COLUMNS = [
    "unique_id", "song_id", "show_id", "tour_id", "artist_id", "venue_id", "song", "position", "_set",
    "tour_name", "tour_when", "venue", "city", "state", "country", "show_date", "showyear", "setlistnotes",
    "artist_name", "is_jame_chart", "sound_check_songs", "is_original", "is_excluded", "gap", "transition",
    "tracktime", "nickname", "is_reprise", "meta", "jamchart_description", "reviews", "artist_slug",
    "permalink", "trans_mark", "is_jam", "footnote", "slug", "row_count",
]

FLAG_COLUMNS = ["is_show_opener", "is_second_set_opener", "is_encore_opener", "is_encore"]

REPORT_EXTRA = [
    "shows_ago", "is_current_show", "era",
    "is_cur_show_opener", "is_cur_second_set_opener", "is_cur_encore_opener", "is_cur_encore",
]

# Per-slot output names of the song statistics: flag, last date, first date,
# count and gap, in that order, for each of the four slots.
SLOT_OUTPUTS = [
    ("is_show_opener", "last_opener_date", "first_opener_date", "show_opener_count", "gap_opener"),
    ("is_second_set_opener", "last_second_set_opener_date", "first_second_set_opener_date",
     "second_set_opener_count", "gap_second_opener"),
    ("is_encore_opener", "last_encore_opener_date", "first_encore_opener_date", "encore_opener_count",
     "gap_encore_opener"),
    ("is_encore", "last_encore_date", "first_encore_date", "encore_count", "gap_encore"),
]


def valid_rows(staged: DataFrame, artist: str = concert.HEADLINE_ARTIST) -> DataFrame:
    """Rows that count: one artist's rows whose exclusion flag is false.

    The artist match is exact; a NULL exclusion flag drops the row because the
    predicate is NULL.
    """
    return staged.where((F.col("artist_name") == F.lit(artist)) & ~F.col("is_excluded"))


def slot_flags(
    rows: DataFrame,
    first_set: str = concert.FIRST_SET,
    second_set: str = concert.SECOND_SET,
    encore: str = concert.ENCORE,
) -> DataFrame:
    """Add the four slot flags to ``rows``.

    * show opener: first set and position literally 1
    * second-set opener and encore opener: the lowest surviving position of
      that set in that show (ties all flagged)
    * encore: the encore label exactly

    The lowest position is a pre-aggregated ``groupBy`` joined back null-safe,
    not a window: a window puts a whole hot show into one task,
    while the aggregate combines map-side and the join can be split by AQE.
    Only rows of the sets that need it are joined, so the others are never shuffled.
    The aggregate has one row per show, so the join deals whole shows: their rows
    repeat notes, venue and tour, which compress well side by side.
    """
    s, p = F.col("_set"), F.col("position")
    sets = {"_lo_second": s == F.lit(second_set), "_lo_encore": s == F.lit(encore), "_lo_none": s.isNull()}
    ranked = s.isNull() | s.isin(second_set, encore)
    lowest = (
        rows.where(ranked)
        .groupBy(F.col("show_id").alias("_lo_show"))
        .agg(*[F.min(F.when(mine, p)).alias(name) for name, mine in sets.items()])
    )
    joined = (
        rows.where(ranked)
        .join(lowest, F.col("show_id").eqNullSafe(F.col("_lo_show")), "left")
        .unionByName(rows.where(~ranked), allowMissingColumns=True)
    )
    lo = F.coalesce(*[F.when(mine, F.col(name)) for name, mine in sets.items()])
    return joined.withColumns({
        "is_show_opener": (s == F.lit(first_set)) & (p == F.lit(1)),
        "is_second_set_opener": (s == F.lit(second_set)) & (p == lo),
        "is_encore_opener": (s == F.lit(encore)) & (p == lo),
        "is_encore": s == F.lit(encore),
    }).drop("_lo_show", *sets)


def date_gap(valid: DataFrame) -> DataFrame:
    """Rank the distinct valid dates newest first: ``gap`` = later distinct dates.

    A NULL date ranks last.  Ranking runs after the distinct, so the single
    ordered window sees one row per calendar day at most.
    """
    dates = valid.select("show_date").distinct()
    rank = F.row_number().over(Window.orderBy(F.col("show_date").desc_nulls_last()))
    return dates.select("show_date", (rank - 1).cast("bigint").alias("gap"))


def era_lookup(dates: DataFrame, eras: DataFrame) -> DataFrame:
    """Left range join of a date column to its era; ends inclusive, open end far future.

    The era table is a handful of literal rows, so it is broadcast and the
    range join runs as a broadcast nested loop over the distinct dates only.
    """
    e = eras.select(
        F.col("era"),
        F.col("start_date").alias("_era_start"),
        F.coalesce(F.col("end_date"), F.lit(concert.OPEN_END)).alias("_era_end"),
    )
    on = F.col("show_date").between(F.col("_era_start"), F.col("_era_end"))
    return dates.join(F.broadcast(e), on, "left").drop("_era_start", "_era_end")


def era_assignment(valid: DataFrame, eras: DataFrame) -> DataFrame:
    """Each distinct non-NULL valid date with its era (NULL in a hole)."""
    dates = valid.where(F.col("show_date").isNotNull()).select("show_date").distinct()
    return era_lookup(dates, eras).select("show_date", "era")


def date_dimension(valid: DataFrame, eras: DataFrame, gaps: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """Materialised ``(show_date, shows_ago, era)`` lookup and whether it may be broadcast.

    ``gaps`` may be a published ``date_gap`` table; otherwise it is computed
    from ``valid``.
    """
    gaps = (date_gap(valid) if gaps is None else gaps).where(F.col("show_date").isNotNull())
    dim = era_lookup(gaps, eras).select("show_date", F.col("gap").alias("shows_ago"), "era")
    return joins.sized(dim)


def dated_rows(rows: DataFrame, valid: DataFrame, eras: DataFrame, gaps: DataFrame | None = None) -> DataFrame:
    """``rows`` (valid rows, possibly flagged) with a date and an id, plus recency and era.

    The date lookup is built from ``valid`` (or a published ``gaps`` table) and
    joined by date: a broadcast hash join when its counted size allows, a
    shuffle join otherwise.
    """
    dim, small = date_dimension(valid, eras, gaps)
    kept = rows.where(F.col("show_date").isNotNull() & F.col("unique_id").isNotNull())
    out = joins.join_checked(kept, dim, "show_date", "inner", small)
    return out.withColumn("is_current_show", F.col("shows_ago") == 0)


def setlist_report(valid: DataFrame, eras: DataFrame, gaps: DataFrame | None = None) -> DataFrame:
    """Every valid performance with recency, era and its four slot flags (unsorted).

    Rows with a NULL date or NULL unique id drop out; flags are computed over
    all valid rows first, so a NULL-date row still holds its position.
    """
    flagged = slot_flags(valid).withColumnsRenamed({f: f"is_cur_{f[3:]}" for f in FLAG_COLUMNS})
    return dated_rows(flagged, valid, eras, gaps).select(*STAGED_COLUMNS, *REPORT_EXTRA)


def sort_report(report: DataFrame) -> DataFrame:
    """Newest date first, then running order."""
    return report.orderBy(F.col("show_date").desc_nulls_last(), F.col("position").asc_nulls_last())


def recent_shows(valid: DataFrame, n: int = 3) -> DataFrame:
    """Date, position and set of every valid row with an id on the ``n`` newest valid dates."""
    newest = valid.select("show_date").dropna().distinct().orderBy(F.col("show_date").desc()).limit(n)
    rows = valid.where(F.col("unique_id").isNotNull()).join(F.broadcast(newest), "show_date")
    return sort_report(rows).select("show_date", "position", "_set")


def _names(col: str = "song"):
    return F.array_join(F.array_sort(F.collect_set(col)), "|")


def song_last_played(valid: DataFrame) -> DataFrame:
    """Per song id: names, last and first date, play count and dates since last play.

    One ``groupBy`` gives every column; the gap comes from the size-checked
    date lookup.  Groups whose last date is NULL drop out.
    """
    per_song = (
        valid.groupBy("song_id")
        .agg(
            _names().alias("song"),
            F.max("show_date").alias("last_played_date"),
            F.count(F.lit(1)).alias("times_played"),
            F.min("show_date").alias("debut_date"),
        )
        .where(F.col("last_played_date").isNotNull())
    )
    gaps, small = joins.sized(date_gap(valid).where(F.col("show_date").isNotNull()))
    lookup = gaps.select(F.col("show_date").alias("last_played_date"), "gap")
    out = joins.join_checked(per_song, lookup, "last_played_date", "inner", small)
    return out.select("song_id", "song", "last_played_date", "times_played", "debut_date", "gap")


def song_slot_stats(report: DataFrame) -> DataFrame:
    """Per song: overall figures and, for each slot, ever/last/first/count/gap.

    ``report`` is the dated valid rows (``dated_rows``).  The slot flags are taken
    over all of them, so a row without a song id can open a set; only songs with
    an id are reported.  Runs as one aggregation.  Gap falls as date rises, so the
    gap at the newest flagged date is the least flagged ``shows_ago``.
    """
    rows = report.select("unique_id", "show_id", "song_id", "song", "_set", "position", "show_date", "shows_ago")
    flagged = slot_flags(rows).where(F.col("song_id").isNotNull())
    aggs = [
        _names().alias("song"),
        F.count(F.lit(1)).alias("times_played"),
        F.max("show_date").alias("last_played_date"),
        F.min("show_date").alias("debut_date"),
        F.min("shows_ago").alias("current_gap"),
    ]
    for flag, last, first, count, gap in SLOT_OUTPUTS:
        f = F.col(flag)
        aggs += [
            F.max(f).alias(flag),
            F.max(F.when(f, F.col("show_date"))).alias(last),
            F.min(F.when(f, F.col("show_date"))).alias(first),
            F.sum(f.cast("int")).cast("bigint").alias(count),
            F.min(F.when(f, F.col("shows_ago"))).alias(gap),
        ]
    out = flagged.groupBy("song_id").agg(*aggs)
    cols = ["song_id", "song", "times_played", "last_played_date", "debut_date", "current_gap"]
    for group in SLOT_OUTPUTS:
        cols += list(group)
    return out.select(*cols)


def song_name_variants(valid: DataFrame) -> DataFrame:
    """Song ids carrying two or more distinct names (exact text) among valid rows."""
    return (
        valid.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.array_sort(F.collect_set("song")).alias("names"))
        .withColumn("name_count", F.size("names").cast("bigint"))
        .where(F.col("name_count") >= 2)
    )


def performance_with_song_stats(report: DataFrame, stats: DataFrame) -> DataFrame:
    """Each reported performance beside its song's statistics (inner join on song id).

    The statistics have one row per song.  Their ``song`` (all names of the id)
    is kept as ``song_names`` next to the performance's own name.
    """
    side = stats.withColumnRenamed("song", "song_names")
    out = report.join(side, "song_id")
    return out.select(*report.columns, *[c for c in side.columns if c != "song_id"])


def performance_gaps(valid: DataFrame) -> DataFrame:
    """Each dated valid performance with its song's previous play date and the shows between.

    ``shows_since_previous`` counts distinct valid dates: the previous play's
    ``shows_ago`` minus this one's, so a song played on consecutive show
    dates has 1 and a debut has NULL.  Two performances of a song on one date
    share the values of that date.  The window runs per song over the song's
    distinct play dates, so a group is bounded by the number of show dates.
    """
    rows = valid.where(F.col("song_id").isNotNull() & F.col("show_date").isNotNull())
    gaps, small = joins.sized(date_gap(valid).where(F.col("show_date").isNotNull()))
    song_dates = joins.join_checked(rows.select("song_id", "show_date").distinct(), gaps, "show_date", "inner", small)
    w = Window.partitionBy("song_id").orderBy("show_date")
    per_date = song_dates.select(
        "song_id", "show_date",
        F.lag("show_date").over(w).alias("previous_date"),
        (F.lag("gap").over(w) - F.col("gap")).alias("shows_since_previous"),
    )
    out = rows.join(per_date, ["song_id", "show_date"], "inner")
    return out.select("unique_id", "show_id", "show_date", "song_id", "song", "previous_date", "shows_since_previous")


def song_transitions(valid: DataFrame) -> DataFrame:
    """How often each song directly follows another within a set, its share and the last date.

    A pair is two valid rows of one show and set at positions that differ by one; tied
    positions give every such pair.  Rows of one song at one place are counted before the
    join, so repeated rows do not multiply in it.
    """
    place = ["show_id", "_set", "position"]
    rows = valid.dropna(subset=[*place, "song_id"])
    played = rows.groupBy(*place, "song_id").agg(F.count(F.lit(1)).alias("n"), F.max("show_date").alias("date"))
    following = played.select("show_id", "_set", (F.col("position") - 1).alias("position"), F.col("song_id").alias("next_song_id"),
                              F.col("n").alias("next_n"), F.col("date").alias("next_date"))
    pairs = played.join(following, place).groupBy("song_id", "next_song_id").agg(
        F.sum(F.col("n") * F.col("next_n")).alias("times"), F.max(F.greatest("date", "next_date")).alias("last_date"))
    share = F.col("times") / F.sum("times").over(Window.partitionBy("song_id"))
    return pairs.select("song_id", "next_song_id", "times", share.alias("share"), "last_date")
