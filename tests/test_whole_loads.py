"""Loads that arrive in parts, fail half-way or bring odd bodies never lose stored rows."""

from __future__ import annotations

import datetime as dt

import pytest

from encore.operators import merge, sweeps
from encore.plans import loads, sinks
from encore.plans.keyed import Change
from encore.sources import responses
from encore.sources.tables import LANDED_SCHEMAS
from encore.streaming import merge as stream_merge

OLD, NEW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
ROWS = "uid long, showid string, loaded_at timestamp"


def combine(target, batch, **more):
    return merge.replace_groups(target, batch, ["uid"], "loaded_at", ["showid"], **more)


def shows(df):
    return sorted((r.uid, r.showid) for r in df.collect())


def test_one_load_in_two_batches_adds_up(spark, scratch):
    first = spark.createDataFrame([(1, "a", NEW), (1, "b", NEW)], ROWS)
    second = spark.createDataFrame([(1, "c", NEW)], ROWS)
    for batch in (first, second, second):
        stream_merge.merge_batch(batch, scratch, loads.attendance_change)
    assert shows(stream_merge.read_target(spark, scratch, first.schema)) == [(1, "a"), (1, "b"), (1, "c")]


def test_a_batch_that_fails_leaves_the_target(spark, scratch):
    first = spark.createDataFrame([(1, "a", OLD)], ROWS)
    stream_merge.merge_batch(first, scratch, loads.attendance_change)

    def broken(batch):
        return Change(batch, "uid", lambda old, new: combine(old, new).selectExpr("uid", "raise_error('planted') AS showid", "loaded_at"))

    with pytest.raises(Exception, match="planted"):
        stream_merge.merge_batch(spark.createDataFrame([(1, "b", NEW)], ROWS), scratch, broken)
    assert shows(stream_merge.read_target(spark, scratch, first.schema)) == [(1, "a")]


def test_refreshed_users_with_an_older_fetch_keep_their_rows(spark):
    target = spark.createDataFrame([(1, "a", NEW), (2, "x", OLD)], ROWS)
    batch = spark.createDataFrame([(1, "b", OLD)], ROWS)
    refreshed = spark.createDataFrame([(1,), (2,)], "uid long")
    assert shows(combine(target, batch, refreshed=refreshed)) == [(1, "a")]


def test_only_complete_bodies_are_good(spark):
    bodies = {'{"data":[]}\n': True, ' {"data":[1,2]}': True, '{"data":[]}{"x":1}': False, "{'data':[]}": False, '{"data":[]}]': False,
              '{"data":[]},0': False, '{"data":"[x"}': False, '{"data":[{"uid":"1"': False, "<html>": False, None: False}
    rows = spark.createDataFrame([(i, "1", NEW, 1, 200, b) for i, b in enumerate(bodies)], LANDED_SCHEMAS["attendance_responses"])
    assert {r.body: r.is_good for r in responses.parse_envelopes(rows).collect()} == bodies


def test_tables_are_replaced_together_and_take_new_columns(spark, scratch):
    store = loads.Store(spark, "whole_loads", scratch)
    names = {n: store.name(n) for n in ("one", "two")}
    sinks.replace_tables({names[n]: (spark.range(2), store.folder(n)) for n in names})
    bad = spark.range(3).selectExpr("raise_error('planted') AS id")
    with pytest.raises(Exception, match="planted"):
        sinks.replace_tables({names["one"]: (spark.range(5), store.folder("one")), names["two"]: (bad, store.folder("two"))})
    assert store.read("one").count() == 2
    store.replace("one", spark.range(4).selectExpr("id", "id * 2 AS twice"))
    assert store.read("one").columns == ["id", "twice"] and store.read("one").count() == 4


def test_edit_times_are_utc_in_any_session(spark):
    edits = spark.createDataFrame([("2026-01-01 00:30:00",), ("2025-12-31 23:30:00",)], "updated_at string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r[0] for r in loads.edited_after(edits, dt.datetime(2026, 1, 1)).collect()] == ["2026-01-01 00:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_next_run_state(spark):
    log = spark.createDataFrame([(OLD, 1, 500, 500, True, OLD), (NEW, 1, 400, 500, False, NEW)], LANDED_SCHEMAS["sweep_log"])
    one = sweeps.next_run_state(log).first()
    assert (one.watermark_uid, one.chunks_completed, one.last_sweep_completed_at is None) == (400, 1, False)
    assert tuple(sweeps.next_run_state(log.limit(0)).first()) == (None, -1, 0, None)
