"""Key selection, merges, cursors and sweeps on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from encore.operators import keys, merge, sweeps
from encore.plans import loads, sweep
from encore.plans.keyed import KeyedTables
from encore.plans.sweep import run_sweep, should_stop
from encore.sources.tables import LANDED_SCHEMAS

T0 = dt.datetime(2025, 1, 1)


def users_df(spark, uids):
    return spark.createDataFrame([(u, f"user{u}", "2020-01-01 00:00:00", T0) for u in uids], LANDED_SCHEMAS["users"])


def attendance_df(spark, rows):
    # rows: (uid, showid, loaded_at)
    return spark.createDataFrame(
        [(u, s, f"user{u}", "2000-01-01", "1", "v", "c", "st", "Main", t) for u, s, t in rows],
        LANDED_SCHEMAS["user_attendance"],
    )


def new_store(spark, folder):
    return loads.Store(spark, f"test_{uuid.uuid4().hex}", folder)


def test_keys_sort_numerically(spark):
    got = [r.uid for r in keys.sorted_keys(users_df(spark, ["10", "9", "2", "9"])).collect()]
    assert got == [2, 9, 10]


def test_key_list_rejects_non_integer(spark):
    with pytest.raises(Exception):
        keys.key_list(users_df(spark, ["1", "x7"])).collect()


def test_cursor_filter(spark):
    k = keys.key_list(users_df(spark, ["2", "9", "10", "11"]))
    got = sorted((r.uid, r.next_mark) for r in keys.cursor_filter(k, 9).collect())
    assert got == [(10, 11), (11, 11)]
    first = sorted(r.uid for r in keys.cursor_filter(keys.key_list(users_df(spark, ["0", "3"])), None).collect())
    assert first == [0, 3]
    assert keys.cursor_filter(k, 11).count() == 0
    assert keys.next_mark(keys.cursor_filter(k, 11), 11) == 11


def test_keyset_chunk(spark):
    k = keys.key_list(users_df(spark, ["1", "2", "9", "10", "11"]))
    first = keys.keyset_chunk(k, None, 2).collect()
    assert [r.uid for r in first] == [1, 2] and not any(r.is_final for r in first)
    last = keys.keyset_chunk(k, 10, 2).collect()
    assert [(r.uid, r.is_final) for r in last] == [(11, True)]
    exact = keys.key_list(users_df(spark, ["1", "2", "9", "10"]))
    assert all(r.is_final for r in keys.keyset_chunk(exact, 2, 2).collect())


def test_top_n(spark):
    k = keys.key_list(users_df(spark, ["10", "9", "2"]))
    assert [r.uid for r in keys.top_n(k, 2).collect()] == [2, 9]
    assert [r.uid for r in keys.top_n(k, 0).collect()] == [2, 9, 10]


def test_replace_groups_propagates_removals_and_keeps_silent_users(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    target = attendance_df(spark, [("1", "10", t1), ("1", "11", t1), ("2", "10", t1), ("3", "12", t1)])
    batch = attendance_df(spark, [("1", "11", t2), ("1", "12", t2)])
    got = merge.replace_groups(target, batch, ["uid"], "loaded_at", ["showid"])
    assert sorted((r.uid, r.showid) for r in got.collect()) == [("1", "11"), ("1", "12"), ("2", "10"), ("3", "12")]
    refreshed = spark.createDataFrame([("1",), ("2",)], "uid string")
    got2 = merge.replace_groups(target, batch, ["uid"], "loaded_at", ["showid"], refreshed=refreshed)
    assert sorted((r.uid, r.showid) for r in got2.collect()) == [("1", "11"), ("1", "12"), ("3", "12")]
    again = merge.replace_groups(got, batch, ["uid"], "loaded_at", ["showid"])
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in got.collect())


def test_replace_groups_ignores_older_fetch(spark):
    old, new = T0, T0 + dt.timedelta(days=1)
    target = attendance_df(spark, [("1", "10", new)])
    batch = attendance_df(spark, [("1", "99", old)])
    got = merge.replace_groups(target, batch, ["uid"], "loaded_at", ["showid"])
    assert [(r.showid) for r in got.collect()] == ["10"]


def test_upsert_newest_wins_and_is_idempotent(spark):
    t1, t2 = T0, T0 + dt.timedelta(days=1)
    schema = "uid bigint, username string, loaded_at timestamp"
    target = spark.createDataFrame([(1, "a", t1), (2, "b", t1)], schema)
    batch = spark.createDataFrame([(1, "a2", t2), (1, "a2", t2), (3, "c", t2), (2, "old", t1 - dt.timedelta(1))],
                                  schema)
    once = merge.upsert(target, batch, ["uid"], "loaded_at")
    assert sorted((r.uid, r.username) for r in once.collect()) == [(1, "a2"), (2, "b"), (3, "c")]
    twice = merge.upsert(once, batch, ["uid"], "loaded_at")
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_sequential_batches_equal_one_merge(spark):
    t = [T0 + dt.timedelta(days=i) for i in range(3)]
    rows = [("1", "10", t[0]), ("1", "11", t[0]), ("1", "11", t[1]), ("2", "5", t[0]), ("2", "5", t[0]),
            ("1", "12", t[2])]
    batch = attendance_df(spark, rows)
    one = merge.replace_groups(batch.limit(0), batch, ["uid"], "loaded_at", ["showid"])
    acc = batch.limit(0)
    for ts in t:
        acc = merge.replace_groups(acc, batch.where(F.col("loaded_at") == F.lit(ts)), ["uid"], "loaded_at",
                                   ["showid"])
    assert sorted(tuple(r) for r in acc.collect()) == sorted(tuple(r) for r in one.collect())
    assert sorted((r.uid, r.showid) for r in one.collect()) == [("1", "12"), ("2", "5")]


def test_should_stop():
    assert should_stop(1, 1, 0, None, 0)
    assert not should_stop(0, 0, 0, None, 0)
    assert not should_stop(1, 0, 25 * 60, 25 * 60, 70 * 60)
    assert should_stop(2, 0, 50 * 60, 25 * 60, 70 * 60)


def _log(result):
    return sorted(((r.chunk_start_uid, r.chunk_end_uid, r.user_count, r.sweep_completed)
                   for r in result.log_rows.collect()), key=lambda x: (x[0] is None, x[0] or 0))


def test_sweep_chunks(spark, scratch):
    users = users_df(spark, ["1", "2", "9", "10", "11"])
    att = attendance_df(spark, [("1", "7", T0), ("11", "8", T0)])
    store = new_store(spark, scratch)
    res = run_sweep(store, users, att, chunk_size=2)
    assert _log(res) == [(1, 2, 2, False), (9, 10, 2, False), (11, 11, 1, True)]
    assert res.completed and res.watermark is None
    got = sorted((r.uid, r.showid) for r in store.read("user_attendance").collect())
    assert got == [(1, "7"), (11, "8")]


def test_sweep_exact_multiple(spark, scratch):
    res = run_sweep(new_store(spark, scratch), users_df(spark, ["1", "2", "9", "10"]), attendance_df(spark, []), chunk_size=2)
    assert _log(res) == [(1, 2, 2, False), (9, 10, 2, True)]


def test_sweep_resume_matches_one_run(spark, scratch):
    users = users_df(spark, ["1", "2", "9", "10", "11"])
    att = attendance_df(spark, [("2", "7", T0), ("10", "8", T0)])
    store = new_store(spark, scratch)
    first = run_sweep(store, users, att, chunk_size=2, max_chunks=1)
    assert _log(first) == [(1, 2, 2, False)] and first.watermark == 2
    rest = run_sweep(store, users, att, chunk_size=2)
    assert _log(rest) == [(9, 10, 2, False), (11, 11, 1, True)]
    starts = {r.sweep_started_at for r in first.log_rows.collect()} | {r.sweep_started_at for r in rest.log_rows.collect()}
    assert len(starts) == 1


def test_sweep_nothing_left_and_no_keys(spark, scratch):
    log = spark.createDataFrame([(T0, 1, 10, 2, False, T0)], LANDED_SCHEMAS["sweep_log"])
    res = run_sweep(new_store(spark, scratch), users_df(spark, ["1", "2"]), attendance_df(spark, []), chunk_size=2,
                    prior_log=log)
    assert _log(res) == [(None, None, 0, True)]
    assert [r.sweep_started_at for r in res.log_rows.collect()] == [T0]
    empty = run_sweep(new_store(spark, scratch + "/b"), users_df(spark, []), attendance_df(spark, []), chunk_size=2)
    assert empty.log_rows.count() == 0


def test_next_run_starts_fresh_after_completed_sweep(spark):
    log = spark.createDataFrame([(T0, 1, 10, 2, True, T0 + dt.timedelta(hours=1))], LANDED_SCHEMAS["sweep_log"])
    state = sweeps.next_run_state(log).first()
    assert state["sweep_started_at"] is None and state["watermark_uid"] == -1
    assert state["last_sweep_completed_at"] == T0 + dt.timedelta(hours=1)


def test_daily_load_moves_cursor_and_full_resync_does_not(spark, scratch):
    store = loads.Store(spark, "test_daily_store", scratch)
    users = users_df(spark, ["1", "5"])
    att = attendance_df(spark, [("1", "10", T0), ("5", "11", T0)])
    first = loads.daily_user_load(store, users, att)
    assert sorted(r.uid for r in first.collect()) == [1, 5]
    assert store.load_cursor("daily_uid") == "5"
    more = users_df(spark, ["1", "5", "7"])
    second = loads.daily_user_load(store, more, attendance_df(spark, [("7", "12", T0)]))
    assert [r.uid for r in second.collect()] == [7]
    assert store.load_cursor("daily_uid") == "7"
    loads.full_resync(store, more, att)
    assert store.load_cursor("daily_uid") == "7"


def test_chunk_bounds_equal_repeated_keyset_chunks(spark, sf0001):
    from encore.sources.tables import read_table

    k = keys.key_list(read_table(spark, sf0001, "users"))
    bounds = [(r.chunk_start, r.chunk_end, r.keys, r.is_final)
              for r in keys.chunk_bounds(k, 100, 37).orderBy("chunk").collect()]
    expected, wm = [], 100
    while True:
        rows = keys.keyset_chunk(k, wm, 37).collect()
        if not rows:
            break
        expected.append((rows[0].uid, rows[-1].uid, len(rows), rows[0].is_final))
        wm = rows[-1].uid
        if rows[0].is_final:
            break
    assert bounds == expected


def _bounds(df):
    return sorted((r.chunk_start_uid, r.chunk_end_uid, r.user_count, r.sweep_completed) for r in df.collect())


def test_sweep_laws_on_landed_tables(spark, scratch, sf0001):
    from encore.sources.tables import read_table

    users, att = read_table(spark, sf0001, "users"), read_table(spark, sf0001, "user_attendance")
    stores = [new_store(spark, f"{scratch}/{name}") for name in ("whole", "part")]
    whole = run_sweep(stores[0], users, att, chunk_size=60)
    part = run_sweep(stores[1], users, att, chunk_size=60, max_chunks=2)
    rest = run_sweep(stores[1], users, att, chunk_size=60)
    assert _bounds(part.log_rows) + _bounds(rest.log_rows) == _bounds(whole.log_rows)
    assert rest.completed and not part.completed
    store = loads.Store(spark, "test_sweep_law_store", f"{scratch}/store")
    resync = loads.full_resync(store, users, att)
    for target in stores:
        swept = target.read("user_attendance")
        assert sorted(tuple(r) for r in swept.select(*resync.columns).collect()) == \
            sorted(tuple(r) for r in resync.collect())


def test_sweep_updates_what_the_daily_load_filled(spark, scratch):
    store = new_store(spark, scratch)
    users = users_df(spark, ["1", "2", "3"])
    loads.daily_user_load(store, users, attendance_df(spark, [("1", "10", T0), ("2", "11", T0)]))
    later = attendance_df(spark, [("1", "12", T0 + dt.timedelta(days=1)), ("3", "13", T0)])
    res = run_sweep(store, users, later, chunk_size=2)
    # The fetch of user 2 brought nothing, so its rows stay.
    assert sorted((r.uid, r.showid) for r in store.read("user_attendance").collect()) == [(1, "12"), (2, "11"), (3, "13")]
    assert store.load_cursor("daily_uid") == "3" and res.last_completed_at is not None


def test_killed_sweep_loses_only_the_open_chunk_in_any_time_zone(spark, scratch, monkeypatch):
    store = new_store(spark, scratch)
    users = users_df(spark, ["1", "2", "3"])
    rows = attendance_df(spark, [("1", "10", T0), ("2", "11", T0), ("3", "12", T0)])
    merged, seen = KeyedTables.merge, []

    def killed_at_the_third(tables, changes):
        if len(seen) == 2:
            raise InterruptedError
        merged(tables, changes)
        # Readers see each chunk with its log row as soon as it is done.
        seen.append((store.read("user_attendance").count(), store.read("users").count(), sweep.sweep_log(store).count()))

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        with monkeypatch.context() as patch:
            patch.setattr(KeyedTables, "merge", killed_at_the_third)
            with pytest.raises(InterruptedError):
                run_sweep(store, users, rows, chunk_size=1)
        assert seen == [(1, 1, 1), (2, 2, 2)]
        rest = run_sweep(store, users, rows.limit(0), chunk_size=1)
        assert _log(rest) == [(3, 3, 1, True)]
        assert len({r.sweep_started_at for r in sweep.sweep_log(store).collect()}) == 1
        assert sorted((r.uid, r.showid) for r in store.read("user_attendance").collect()) == [(1, "10"), (2, "11")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_chunks_are_committed_without_writing_their_rows_again(spark, scratch):
    store = new_store(spark, scratch)
    rows = attendance_df(spark, [("1", "10", T0), ("2", "11", T0), ("3", "12", T0)])
    res = run_sweep(store, users_df(spark, ["1", "2", "3"]), rows, chunk_size=1)
    assert _log(res) == [(1, 1, 1, False), (2, 2, 1, False), (3, 3, 1, True)]
    assert store.keyed.current()[0] == 3  # a version for each chunk
    assert [len(os.listdir(store.folder(f"_keyed/{t}"))) for t in ("users", "user_attendance")] == [1, 1]
    assert not any(p.partly for p in store.keyed.current()[1])
