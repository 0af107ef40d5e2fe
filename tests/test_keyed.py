"""Merges into keyed tables touch only the files that hold their keys, and are seen as a whole."""

from __future__ import annotations

import random

import pytest

from encore.operators import merge
from encore.plans.keyed import Change, KeyedTables, Take

ROWS = "uid long, showid string, at int"


def groups(batch, **more):
    return Change(batch, "uid", lambda old, new: merge.replace_groups(old, new, ["uid"], "at", ["showid"]), "showid", **more)


def rows(spark, users, at, shows=5):
    return spark.createDataFrame([(u, str(s), at) for u in users for s in range(shows)], ROWS)


def found(tables, name="a"):
    return sorted((r.uid, r.showid, r.at) for r in tables.read(name).collect())


def files(tables, name="a"):
    return {p.path for p in tables.current()[1] if p.table == name}


def test_a_load_of_ten_users_leaves_all_other_files_in_place(spark, scratch):
    tables = KeyedTables(spark, scratch, file_rows=500)
    tables.merge({"a": groups(rows(spark, range(1000), 1))})
    before = files(tables)
    assert len(before) == 10
    tables.merge({"a": groups(rows(spark, range(300, 310), 2, shows=2))})
    assert len(before - files(tables)) <= 2
    tables.merge({"a": groups(rows(spark, range(1000, 1010), 1))})
    assert len(before - files(tables)) <= 3
    assert found(tables) == sorted((u, str(s), 2 if 300 <= u < 310 else 1) for u in range(1010) for s in range(2 if 300 <= u < 310 else 5))


def test_files_stay_bounded_as_a_table_grows_tenfold(spark, scratch):
    tables = KeyedTables(spark, scratch, file_rows=200)
    users = random.Random(1).sample(range(10_000), 400)
    for i in range(0, 400, 40):
        tables.merge({"a": groups(rows(spark, users[i : i + 40], 1))})
        assert max(p.row_count for p in tables.current()[1]) <= 400
    assert found(tables) == sorted((u, str(s), 1) for u in users for s in range(5))


def test_a_crowded_key_is_split_and_found_again(spark, scratch):
    tables = KeyedTables(spark, scratch, file_rows=300)
    tables.merge({"a": groups(rows(spark, range(50), 1).union(rows(spark, [25], 1, shows=2000)).distinct())})
    assert sum(p.low <= 25 <= p.high for p in tables.current()[1]) > 3
    tables.merge({"a": groups(rows(spark, [25], 2, shows=1))})
    assert [r for r in found(tables) if r[0] == 25] == [(25, "0", 2)]


def test_a_range_is_replaced_without_touching_other_rows(spark, scratch):
    tables = KeyedTables(spark, scratch, file_rows=10_000)
    tables.merge({"a": groups(rows(spark, range(100), 1))})
    (old,) = files(tables)
    tables.merge({"a": groups(rows(spark, range(40, 50, 2), 2, shows=1), within=(40, 49))})
    assert old in files(tables) and len(files(tables)) == 2
    expected = sorted((u, str(s), 2 if u in range(40, 50, 2) else 1) for u in range(100) for s in range(1 if u in range(40, 50, 2) else 5))
    assert found(tables) == expected
    tables.compact({"a": ("uid", "showid")})
    assert len(files(tables)) == 1 and old not in files(tables) and found(tables) == expected


def test_tables_change_together_or_not_at_all(spark, scratch):
    tables = KeyedTables(spark, scratch)
    tables.merge({"a": groups(rows(spark, [1], 1)), "b": groups(rows(spark, [2], 1))})
    seen = tables.read("a")
    broken = Change(rows(spark, [3], 2), "uid", lambda old, new: new.selectExpr("uid", "raise_error('planted') AS showid", "at"))
    with pytest.raises(Exception, match="planted"):
        tables.merge({"a": groups(rows(spark, [1], 2)), "b": broken})
    assert {r[2] for r in found(tables)} == {r[2] for r in found(tables, "b")} == {1}
    tables.merge({"a": groups(rows(spark, [1], 2))})
    assert {r.at for r in seen.collect()} == {1} and {r[2] for r in found(tables)} == {2}
    with pytest.raises(ValueError, match="no table c"):
        tables.read("c")


def test_prepared_rows_are_taken_range_by_range_and_refused_after_another_merge(spark, scratch):
    tables = KeyedTables(spark, scratch)
    tables.merge({"a": groups(rows(spark, range(10), 1))})
    prepared = tables.prepare({"a": groups(rows(spark, range(6), 2, shows=1), within=(0, 5))})
    tables.merge({"a": Take(prepared, 0, 2)})
    assert found(tables) == sorted((u, str(s), 2 if u < 3 else 1) for u in range(10) for s in range(1 if u < 3 else 5))
    KeyedTables(spark, scratch).merge({"a": groups(rows(spark, [4], 3))})
    with pytest.raises(Exception, match="version=3"):
        tables.merge({"a": Take(prepared, 3, 5)})
    assert [r for r in found(tables) if r[0] == 4] == [(4, str(s), 3) for s in range(5)]


def test_prepared_rows_are_committed_without_a_spark_job(spark, scratch):
    tables = KeyedTables(spark, scratch)
    prepared = tables.prepare({"a": groups(rows(spark, range(6), 1), within=(0, 5))})
    spark.sparkContext.setJobGroup("commits", "commits")
    for user in range(6):
        tables.merge({"a": Take(prepared, user, user)})
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("commits")
    spark.sparkContext.setJobGroup("after", "after")
    assert tables.current()[0] == 6 and found(tables) == sorted((u, str(s), 1) for u in range(6) for s in range(5))


def test_a_large_load_is_sorted_in_several_tasks(spark, scratch):
    tables = KeyedTables(spark, scratch)
    batch = spark.range(1_200_000).selectExpr("id AS uid", "'1' AS showid", "1 AS at")
    tables.merge({"a": Change(batch, "uid", lambda old, new: new, settle=lambda df: df)})
    assert len(files(tables)) >= 3 and max(p.row_count for p in tables.current()[1]) < 600_000
