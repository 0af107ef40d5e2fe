"""What the records so far say about what comes next.

Estimates are learned from earlier rows of the same tables by counting, in groups whose
number the calendar or a fixed set of ranges bounds, so no model has to be kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.casts import utc_day
from encore.operators.attendance import current_attendance, with_numeric_uid
from encore.operators.joins import materialize
from encore.operators.setlist import slot_flags

YEAR = 365
#: Slots of a show, and the flag of the rows that fill them.
SLOTS = {"show_opener": "is_show_opener", "second_set_opener": "is_second_set_opener", "encore_opener": "is_encore_opener"}
#: Earlier syncs and changes are told apart up to this many.
HISTORY = 3
#: How much a group's rate is drawn towards the rate of all, in syncs.
PRIOR = 20


def show_attendance_estimate(shows: DataFrame, attendance: DataFrame) -> DataFrame:
    """How many attendees each show of the last year will have a year on.

    Users mark shows late, and how late is known from earlier shows: ``known_share`` is the part of
    a year's marks that came in by the show's present age.  It is NULL when no show is old
    enough to tell.
    """
    marks = attendance.groupBy("uid", "showid").agg(F.min("loaded_at").alias("at"))
    known = marks.groupBy("showid", utc_day("at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    dates = shows.select("showid", F.try_to_date("showdate", "yyyy-MM-dd").alias("show_date"))
    known = materialize(known.join(dates, "showid"))
    begin, end = attendance.agg(utc_day(F.min("loaded_at")), utc_day(F.max("loaded_at"))).first()
    begin, end = F.lit(begin).cast("date"), F.lit(end).cast("date")

    delay = F.greatest(F.datediff("day", "show_date"), F.lit(0))
    settled = known.where(F.col("show_date").between(begin, F.date_sub(end, YEAR))).select(delay.alias("age_days"), "n").where(F.col("age_days") <= YEAR)
    ages = attendance.sparkSession.range(YEAR + 1).select(F.col("id").cast("int").alias("age_days"), F.lit(0).cast("bigint").alias("n"))
    per_age = settled.union(ages).groupBy("age_days").agg(F.sum("n").alias("n"))  # one row for each day of a year
    upto, all_ages = Window.orderBy("age_days"), Window.partitionBy()
    curve = per_age.select("age_days", (F.sum("n").over(upto) / F.nullif(F.sum("n").over(all_ages), F.lit(0))).alias("known_share"))

    recent = dates.where((F.col("show_date") > F.date_sub(end, YEAR)) & (F.col("show_date") <= end)).withColumn("age_days", F.datediff(end, "show_date"))
    out = recent.join(known.groupBy("showid").agg(F.sum("n").alias("attendees")), "showid", "left").join(curve, "age_days")
    attendees = F.coalesce("attendees", F.lit(0)).cast("bigint")
    return out.select("showid", "show_date", "age_days", attendees.alias("attendees"), "known_share", (attendees / F.nullif("known_share", F.lit(0.0))).alias("expected_attendees"))


def repoll_priority(users: DataFrame, attendance: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per user: the syncs before ``cutoff``, how many of them changed the history, and how likely the next one does.

    The chance is the share of changed syncs among those that earlier met users alike: by how many
    shows they had marked, how often they had been synced and how often that had changed anything.
    """
    before = F.col("loaded_at") < F.lit(cutoff)
    keys = ["uid", "loaded_at"]
    shows = with_numeric_uid(attendance.where(before).select("uid", "loaded_at", "showid")).distinct()
    found = shows.groupBy(*keys).agg(F.count(F.lit(1)).alias("shows"), F.bit_xor(F.xxhash64("showid")).alias("one"), F.bit_xor(F.xxhash64("showid", F.lit(1))).alias("other"))
    syncs = with_numeric_uid(users.where(before).select(*keys)).distinct().join(found, keys, "left")
    syncs = syncs.select(*keys, F.coalesce("shows", F.lit(0)).alias("shows"), F.struct("shows", "one", "other").alias("history"))
    of_user = Window.partitionBy("uid").orderBy("loaded_at")  # one row per sync, not per show
    first = F.row_number().over(of_user) == 1
    syncs = syncs.withColumn("changed", F.when(~first, ~F.col("history").eqNullSafe(F.lag("history").over(of_user))))
    upto = of_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    syncs = syncs.select(*keys, "shows", "changed", F.count(F.lit(1)).over(upto).alias("syncs"), F.count_if("changed").over(upto).alias("changes"))
    alike = F.struct(F.floor(F.log2(F.col("shows") + 1)).alias("size"), F.least("syncs", F.lit(HISTORY)).alias("syncs"), F.least("changes", F.lit(HISTORY)).alias("changes"))
    syncs = materialize(syncs.withColumn("alike", alike).withColumn("met", F.lag("alike").over(of_user)))

    share = F.avg(F.col("changed").cast("int"))
    overall = syncs.agg(share).first()[0]
    overall = 0.5 if overall is None else overall
    rates = syncs.where("changed IS NOT NULL").groupBy(F.col("met").alias("alike")).agg(((F.count_if("changed") + PRIOR * overall) / (F.count(F.lit(1)) + PRIOR)).alias("rate"))
    newest = syncs.groupBy("uid").agg(F.max_by(F.struct(F.col("loaded_at").alias("last_synced_at"), "syncs", F.col("changes").alias("changed_syncs"), "alike"), "loaded_at").alias("s"))
    return newest.select("uid", "s.*").join(rates, "alike", "left").select("uid", "last_synced_at", "syncs", "changed_syncs", F.coalesce("rate", F.lit(overall)).alias("change_probability"))


def most_played_unseen(valid: DataFrame, attendance: DataFrame, top: int = 10) -> DataFrame:
    """For each user, the ``top`` most played songs that they never saw live, ties to the smaller id.

    Songs are numbered by how often they were played.  Those a user has not seen are the gaps in
    the numbers of those they have, so only seen songs are joined, never all songs with all users.
    """
    songs = valid.where("song_id IS NOT NULL").groupBy("song_id").agg(F.count(F.lit(1)).alias("times_played"), F.max("show_date").alias("last_played_date"))
    number = F.row_number().over(Window.orderBy(F.desc("times_played"), "song_id"))  # one row per song of the catalogue
    songs = materialize(songs.withColumn("number", number))
    played = valid.select("show_id", "song_id").distinct().join(songs.select("song_id", "number"), "song_id")
    current = with_numeric_uid(current_attendance(attendance.select("uid", "showid", "loaded_at")))
    seen = current.select("uid", F.col("showid").try_cast("int").alias("show_id")).join(played, "show_id").groupBy("uid").agg(F.collect_set("number").alias("seen"))
    users = with_numeric_uid(attendance.select("uid")).distinct().join(seen, "uid", "left")
    numbers = F.coalesce("seen", F.array().cast("array<int>"))
    gaps = F.slice(F.array_except(F.sequence(F.lit(1), F.size(numbers) + top), numbers), 1, top)
    unseen = users.select("uid", F.posexplode(gaps).alias("place", "number"))
    return unseen.join(songs, "number").select("uid", (F.col("place") + 1).alias("rank"), "song_id", "times_played", "last_played_date")


def _shares(flagged: DataFrame) -> DataFrame:
    """Per slot and song: its share of the slot's rows, one added for every song, and its share of all rows."""
    songs = flagged.where("song_id IS NOT NULL").groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"), *[F.count_if(flag).alias(slot) for slot, flag in SLOTS.items()])
    long = songs.select("song_id", "plays", F.inline(F.array(*[F.struct(F.lit(slot).alias("slot"), F.col(slot).alias("filled")) for slot in SLOTS])))
    totals = long.groupBy("slot").agg(F.sum("plays").alias("all_plays"), F.sum("filled").alias("all_filled"), F.count(F.lit(1)).alias("songs"))
    joined = long.join(F.broadcast(totals), "slot")  # one row per slot
    return joined.select("slot", "song_id", ((F.col("filled") + 1) / (F.col("all_filled") + F.col("songs"))).alias("in_slot"), (F.col("plays") / F.col("all_plays")).alias("anywhere"))


def _mixed(weight: float) -> Column:
    return weight * F.col("in_slot") + (1 - weight) * F.col("anywhere")


def next_show_forecast(valid: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per slot and song known before ``cutoff``: the chance that the song fills the slot at the next show.

    It mixes how often a song filled the slot with how often it was played at all.  The weights are those
    that would have foretold the last known year best from the years before.
    """
    known = valid.where(F.col("show_date") < F.lit(cutoff))
    split = known.agg(F.date_sub(F.max("show_date"), YEAR)).first()[0]
    earlier = _shares(slot_flags(known.where(F.col("show_date") < F.lit(split).cast("date"))))
    last = slot_flags(known.where(F.col("show_date") >= F.lit(split).cast("date")))
    filled = last.select("song_id", F.explode(F.array(*[F.when(F.col(flag), slot) for slot, flag in SLOTS.items()])).alias("slot")).where("slot IS NOT NULL")
    weights = [w / 20 for w in range(1, 20)]
    losses = filled.join(earlier, ["slot", "song_id"]).agg(*[F.avg(-F.log(_mixed(w))) for w in weights]).first()
    best = min(zip(losses, weights))[1] if losses[0] is not None else 0.5
    return _shares(slot_flags(known)).select("slot", "song_id", _mixed(best).alias("probability"))
