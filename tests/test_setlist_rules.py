"""Golden cases for the recency and slot rules on a small hand-built setlist."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators import setlist, staging
from encore.sources import eras as era_sources
from encore.sources.tables import text_schema
from encore import concert

D = dt.date

# uniqueid, showid, showdate, artist, set, position, songid, song, exclude
GOLDEN = [
    ("1", "10", "1997-11-22", "Main", "1", "1", "100", "Alpha", "0"),
    ("2", "10", "1997-11-22", "Main", "1", "2", "101", "Beta", "0"),
    ("3", "10", "1997-11-22", "Main", "2", "3", "105", "Zeta", "0"),
    ("4", "10", "1997-11-22", "Main", "e", "4", "100", "Alpha", "0"),
    ("5", "11", "2002-12-31", "Main", "1", "1", "103", "Delta", "1"),
    ("6", "11", "2002-12-31", "Main", "1", "2", "100", "Alpha", "0"),
    ("7", "11", "2002-12-31", "Main", "2", "3", "103", "Delta", "1"),
    ("8", "11", "2002-12-31", "Main", "2", "4", "101", "Beta II", "0"),
    ("9", "12", "2009-03-06", "Main", "1", "1", "101", "Beta", "0"),
    ("10", "12", "2009-03-06", "Main", "e", "2", "102", "Gamma", "0"),
    ("11", "12", "2009-03-06", "Main", "e", "3", "100", "Alpha", "0"),
    ("12", "12", "2009-03-06", "Main", "e2", "4", "104", "Epsilon", "0"),
    ("13", "13", "2009-03-06", "Main", "1", "1", "102", "Gamma", "0"),
    ("14", "14", "2010-05-01", "Side", "1", "1", "100", "Alpha", "0"),
    ("15", "15", "2011-01-01", "Main", "1", "1", "100", "Alpha", None),
]


@pytest.fixture(scope="module")
def valid(spark):
    cols = concert.RAW_COLUMNS["setlists"]
    fields = ["uniqueid", "showid", "showdate", "artist_name", "set", "position", "songid", "song", "exclude"]
    rows = [tuple(dict(zip(fields, r)).get(c) for c in cols) for r in GOLDEN]
    raw = spark.createDataFrame(rows, text_schema(cols))
    return setlist.valid_rows(staging.stage_setlists(raw), artist="Main")


def test_date_gap_counts_distinct_valid_dates(spark, valid):
    got = {r.show_date: r.gap for r in setlist.date_gap(valid).collect()}
    assert got == {D(2009, 3, 6): 0, D(2002, 12, 31): 1, D(1997, 11, 22): 2}


def test_slot_flags(spark, valid):
    flags = {r.unique_id: (r.is_show_opener, r.is_second_set_opener, r.is_encore_opener, r.is_encore)
             for r in setlist.slot_flags(valid).collect()}
    assert set(flags) == {1, 2, 3, 4, 6, 8, 9, 10, 11, 12, 13}
    assert flags[1] == (True, False, False, False)
    assert flags[3] == (False, True, False, False)
    assert flags[4] == (False, False, True, True)
    assert flags[6] == (False, False, False, False)   # not promoted to show opener
    assert flags[8] == (False, True, False, False)   # promoted to second-set opener
    assert flags[11] == (False, False, False, True)  # encore only
    assert flags[12] == (False, False, False, False)  # e2 is not an encore
    assert flags[13][0] is True


def test_report_rows_and_eras(spark, valid):
    report = setlist.setlist_report(valid, era_sources.inline_eras(spark))
    rows = report.collect()
    assert len(rows) == 11
    eras = {r.show_date: r.era for r in rows}
    assert eras == {D(2009, 3, 6): "3.0", D(2002, 12, 31): "2.0", D(1997, 11, 22): "1.0"}
    seeded = setlist.setlist_report(valid, era_sources.read_era_seed(spark))
    assert {r.unique_id for r in seeded.where(F.col("era").isNull()).collect()} == {6, 8}


def test_song_slot_stats_golden(spark, valid):
    dated = setlist.dated_rows(valid, valid, era_sources.inline_eras(spark))
    stats = {r.song_id: r for r in setlist.song_slot_stats(dated).collect()}
    assert set(stats) == {100, 101, 102, 104, 105}
    a = stats[100]
    assert (a.song, a.times_played, a.debut_date, a.last_played_date, a.current_gap) == (
        "Alpha", 4, D(1997, 11, 22), D(2009, 3, 6), 0)
    assert (a.show_opener_count, a.gap_opener) == (1, 2)
    assert (a.second_set_opener_count, a.gap_second_opener, a.is_second_set_opener) == (0, None, False)
    assert (a.encore_opener_count, a.gap_encore_opener) == (1, 2)
    assert (a.encore_count, a.gap_encore) == (2, 0)
    b = stats[101]
    assert set(b.song.split("|")) == {"Beta", "Beta II"}
    assert (b.times_played, b.show_opener_count, b.gap_opener) == (3, 1, 0)
    assert (b.second_set_opener_count, b.gap_second_opener) == (1, 1)
    z = stats[105]
    assert (z.current_gap, z.second_set_opener_count, z.gap_second_opener) == (2, 1, 2)
    e = stats[104]
    assert (e.is_show_opener, e.show_opener_count, e.last_opener_date, e.gap_opener) == (False, 0, None, None)


def test_song_last_played(spark, valid):
    got = {r.song_id: (r.times_played, r.gap) for r in setlist.song_last_played(valid).collect()}
    assert got[100] == (4, 0)
    assert got[105] == (1, 2)


def test_all_null_flags_give_null_count(spark):
    rows = spark.createDataFrame(
        [(1, 1, 5, "x", None, None, D(2020, 1, 1), 0)],
        "unique_id int, show_id int, song_id int, song string, _set string, position int, show_date date, "
        "shows_ago bigint",
    )
    r = setlist.song_slot_stats(rows).first()
    assert r.is_second_set_opener is None and r.second_set_opener_count is None
    assert r.is_show_opener is None and r.show_opener_count is None


def test_row_without_song_id_can_open_a_set(spark):
    rows = spark.createDataFrame(
        [(1, 1, None, "x", "2", 4, D(2020, 1, 1), 0), (2, 1, 5, "y", "2", 5, D(2020, 1, 1), 0)],
        "unique_id int, show_id int, song_id int, song string, _set string, position int, show_date date, "
        "shows_ago bigint",
    )
    stats = setlist.song_slot_stats(rows).collect()
    assert [(r.song_id, r.is_second_set_opener, r.second_set_opener_count) for r in stats] == [(5, False, 0)]


def test_era_bounds_inclusive_and_holes(spark):
    dates = spark.createDataFrame([(D(2000, 12, 31),), (D(2001, 6, 1),), (D(2002, 12, 31),), (D(2030, 1, 1),)],
                                  "show_date date")
    got = {r.show_date: r.era for r in setlist.era_lookup(dates, era_sources.inline_eras(spark)).collect()}
    assert got == {D(2000, 12, 31): "1.0", D(2001, 6, 1): None, D(2002, 12, 31): "2.0", D(2030, 1, 1): "3.0"}
