"""Property tests: merge laws and chunking against brute force on generated rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.operators import keys, merge

T0 = dt.datetime(2025, 1, 1)
SCHEMA = "uid string, showid string, loaded_at timestamp"

fetch_rows = st.lists(
    st.tuples(st.sampled_from(["1", "2", "3"]), st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 3)),
    min_size=0, max_size=14,
)


def _current(rows):
    """Brute force: per uid, its rows at its newest load, one per show."""
    newest = {}
    for uid, _, t in rows:
        newest[uid] = max(newest.get(uid, t), t)
    return {(uid, show, newest[uid]) for uid, show, t in rows if t == newest[uid]}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fetch_rows)
def test_group_replace_laws(spark, rows):
    data = [(u, s, T0 + dt.timedelta(days=t)) for u, s, t in rows]
    batch = spark.createDataFrame(data, SCHEMA)
    one = merge.replace_groups(batch.limit(0), batch, ["uid"], "loaded_at", ["showid"])
    got = {tuple(r) for r in one.collect()}
    assert got == _current(data)
    acc = batch.limit(0)
    for t in sorted({d[2] for d in data}):
        acc = merge.replace_groups(acc, batch.where(F.col("loaded_at") == F.lit(t)), ["uid"], "loaded_at", ["showid"])
    assert Counter(tuple(r) for r in acc.collect()) == Counter(tuple(r) for r in one.collect())
    again = merge.replace_groups(one, batch, ["uid"], "loaded_at", ["showid"])
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in one.collect())


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.sets(st.integers(0, 5000), max_size=60), st.integers(1, 9), st.integers(-1, 3000), st.integers(1, 6))
def test_chunk_bounds_brute_force(spark, uids, size, watermark, parts):
    df = spark.createDataFrame([(u,) for u in uids], "uid bigint").repartition(parts)
    got = [(r.chunk_start, r.chunk_end, r.keys, r.is_final)
           for r in keys.chunk_bounds(df, watermark, size).orderBy("chunk").collect()]
    rest = sorted(u for u in uids if u > watermark)
    chunks = [rest[i:i + size] for i in range(0, len(rest), size)]
    expected = [(c[0], c[-1], len(c), i == len(chunks) - 1) for i, c in enumerate(chunks)]
    assert got == expected
