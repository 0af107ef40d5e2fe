"""What queries move between tasks and what they collect on the driver, read from their plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators import attendance, merge, setlist

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def plan(capsys):
    def text(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return text


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_songs_of_all_shows_are_not_collected_on_the_driver(spark, plan):
    valid = spark.createDataFrame([(7, 1, dt.date(2020, 1, 1)), (7, 1, dt.date(2020, 1, 1)), (8, 1, dt.date(2021, 1, 1)), (8, None, None)],
                                  "show_id int, song_id int, show_date date")
    current = spark.createDataFrame([("3", "7"), ("3", "8"), ("4", "8"), ("4", "x")], "uid string, showid string")
    seen = attendance.user_song_seen_counts(valid, current)
    assert "Broadcast" not in plan(seen)
    assert sorted(tuple(r) for r in seen.collect()) == [(3, 1, 3, 2, dt.date(2021, 1, 1)), (4, 1, 1, 1, dt.date(2021, 1, 1))]


def test_current_attendance_shuffles_whole_rows_once(spark, plan, no_broadcast):
    rows = spark.createDataFrame([("1", "7", "a", T0), ("1", "7", "a", T0), ("2", "7", "b", T0)], "uid string, showid string, venue string, loaded_at timestamp")
    current = attendance.current_attendance(rows)
    # Two shuffles are of the users' newest loads, one is of the rows.
    assert plan(current).count("Exchange hashpartitioning") == 3
    assert sorted((r.uid, r.venue) for r in current.collect()) == [("1", "a"), ("2", "b")]


def test_more_attendance_takes_more_tasks(spark, plan, no_broadcast, monkeypatch):
    monkeypatch.setattr(attendance, "TASK_ROWS", 10)
    rows = spark.range(1000).select(F.expr("string(id % 100)").alias("uid"), F.expr("string(id)").alias("showid"), F.lit(T0).alias("loaded_at"))
    current = attendance.current_attendance(rows)
    assert "100), REPARTITION_BY_NUM" in plan(current) and current.count() == 1000


def test_attendees_are_joined_to_performances_without_sorting_them(spark, plan, no_broadcast):
    names = ["showid", "showdate", "songid", "position", "set", "tourname", "tourwhen", "artist_name", "song"]
    setlists = spark.createDataFrame([("7", *"abcdef", "x", "s"), ("7", *"abcdef", "x", "t"), ("8", *"abcdef", "x", "s")], names)
    current = spark.createDataFrame([("1", "n", "7", "v", "w", "c", "s", "x"), ("2", "n", "7", "v", "w", "c", "s", "x")],
                                    ["uid", "username", "showid", "venueid", "venue", "city", "state", "artist_name"])
    found = attendance.attendee_setlists(setlists, current)
    assert "ShuffledHashJoin" in plan(found)
    assert sorted((r.showid, r.song, r.uid or "") for r in found.collect()) == [("7", "s", "1"), ("7", "s", "2"), ("7", "t", "1"), ("7", "t", "2"), ("8", "s", "")]


def test_rows_dealt_out_by_user_are_settled_without_another_shuffle(spark, plan):
    later = T0 + dt.timedelta(days=1)
    rows = spark.createDataFrame([
        (1, "7", T0, 0), (1, "8", later, 1), (1, "8", later, 1),  # a newer fetch with a copy replaces the stored row
        (2, "7", T0, 0), (2, "9", later, 1),  # not wanted: stays as stored
        (3, "7", T0, 0),  # wanted, but nothing was fetched
        (1, None, None, 2), (3, None, None, 2)], "uid long, showid string, loaded_at timestamp, origin int")
    dealt = rows.repartitionByRange(3, "uid")
    kept = merge.newest_together(dealt, "uid", "loaded_at", ["showid"], "origin", only_wanted=True)
    assert plan(kept).count("Exchange") == 1 and plan(kept).count("Sort ") == 1
    assert sorted((r.uid, r.showid) for r in kept.collect()) == [(1, "8"), (2, "7"), (3, "7")]
    kept = merge.newest_together(dealt, "uid", "loaded_at", ["showid"], "origin", only_wanted=True, refreshed=True)
    assert sorted((r.uid, r.showid) for r in kept.collect()) == [(1, "8"), (2, "7")]


def test_only_sets_with_an_opener_to_find_are_shuffled(spark, plan, no_broadcast):
    rows = spark.createDataFrame([(7, "1", 1), (7, "1", 2), (7, "2", 4), (7, "2", 3), (7, "2", 3), (7, "e", 5), (7, "e", 6), (7, None, 8), (7, None, 9),
                                  (8, "2", 4), (None, "2", 2), (None, "2", 1), (9, "e", None)], "show_id int, _set string, position int")
    flagged = setlist.slot_flags(rows)
    # Below the last shuffle lies the scan for the lowest positions; the other one gives the rest without a shuffle.
    assert plan(flagged).rpartition("Exchange")[2].count("Scan") == 2
    found = {(r.show_id, r._set, r.position): (r.is_show_opener, r.is_second_set_opener, r.is_encore_opener) for r in flagged.collect()}
    assert flagged.count() == 13 and {k for k, v in found.items() if v[0]} == {(7, "1", 1)}
    assert {k for k, v in found.items() if v[1]} == {(7, "2", 3), (8, "2", 4), (None, "2", 1)}
    assert {k for k, v in found.items() if v[2]} == {(7, "e", 5)}
    assert found[7, None, 8] == (False, None, None) and found[7, None, 9] == (False, False, False) and found[9, "e", None] == (False, False, None)
