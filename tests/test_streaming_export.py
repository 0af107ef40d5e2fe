"""Streaming merges independent of batch boundaries, and the JSON export round trip."""

from __future__ import annotations

import json
import os
from collections import Counter

from pyspark.sql import functions as F

from encore import jobs
from encore.operators import attendance, merge
from encore.plans import sinks
from encore.sources.tables import read_table, schema_of
from encore.streaming import merge as stream_merge


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_attendance_stream_batches_and_restart(spark, scratch, sf0001):
    landed = read_table(spark, sf0001, "user_attendance")
    src = f"{scratch}/landed"
    # Land the table as several files, one per group of fetch times, so the
    # stream sees several micro-batches.
    (landed.withColumn("_part", F.pmod(F.dayofyear("loaded_at"), F.lit(4)))
     .repartition("_part").drop("_part").write.parquet(src))
    target, ckpt = f"{scratch}/target", f"{scratch}/ckpt"
    got = stream_merge.attendance_stream_merge(spark, src, schema_of("user_attendance"), target, ckpt,
                                               file_rows=500, max_files_per_trigger=1)
    expected = attendance.with_numeric_uid(attendance.current_attendance(landed))
    assert _rows(got) == _rows(expected.select(*got.columns))
    again = stream_merge.attendance_stream_merge(spark, src, schema_of("user_attendance"), target, ckpt, file_rows=500)
    assert _rows(again) == _rows(got)


def test_users_stream_upsert(spark, scratch, sf0001):
    landed = read_table(spark, sf0001, "users")
    src = f"{scratch}/landed"
    landed.repartition(3).write.parquet(src)
    got = stream_merge.users_stream_upsert(spark, src, schema_of("users"), f"{scratch}/t", f"{scratch}/c",
                                           file_rows=500, max_files_per_trigger=1)
    numeric = attendance.with_numeric_uid(landed)
    expected = merge.latest_per_key(numeric, ["uid"], "loaded_at")
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_export_round_trip(spark, scratch, sf0001):
    rows = jobs.attendee_setlists(spark, sf0001)
    out = sinks.export_json_parquet(rows, f"{scratch}/export", target_bytes=200_000)
    parsed = Counter(tuple(json.loads(r.json_data)[c] for c in rows.columns) for r in out.collect())
    assert parsed == _rows(rows)
    sizes = sorted(os.path.getsize(f"{scratch}/export/{f}") for f in os.listdir(f"{scratch}/export") if f.endswith(".parquet"))
    assert len(sizes) > 1 and all(170_000 < size < 230_000 for size in sizes[1:])
    sample = json.loads(out.first().json_data)
    assert set(sample) == set(rows.columns)
    assert sinks.export_json_parquet(rows.limit(3), f"{scratch}/export").count() == 3


def test_export_writes_its_text_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "work_dir", lambda *_: f"{scratch}/staged")
    rows = spark.range(400_000).select(*[F.expr(f"string(xxhash64(id, {i}) % 50)").alias(f"column_{i}") for i in range(8)])
    out = sinks.export_json_parquet(rows, f"{scratch}/export", target_bytes=2_000_000)
    assert out.count() == 400_000

    def size(folder):
        return sum(os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(folder) for name in names)

    assert size(f"{scratch}/staged") < size(f"{scratch}/export") / 2


def test_batches_are_read_once_recorded(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(2, "b"), (1, "a"), (2, "b"), (None, "c")], "at int, name string")
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "append_rows", lambda *_: None)  # as if lost before the records were written
        sinks.append_batches(rows, scratch, "at")
    for _ in range(2):
        sinks.append_batches(rows, scratch, "at")
    assert _rows(sinks.read_batches(spark, scratch)) == _rows(rows.union(rows))
