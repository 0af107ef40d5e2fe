"""Model build gating and the quality gate on planted faults."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from encore import concert, jobs
from encore.functions import casts
from encore.operators import quality, staging
from encore.operators.quality import QualityGateError
from encore.plans import build
from encore.plans.loads import Store
from encore.sources import eras as era_sources
from encore.sources.tables import read_table, table_path


def _copy(spark, src, dst, planted=None):
    for t in concert.CATALOGUE_TABLES:
        df = read_table(spark, src, t)
        if planted and t in planted:
            df = planted[t](df)
        df.write.parquet(table_path(dst, t))


def _by_check(df):
    return {(r.model, r.column_name, r.check_name): (r.failures, r.passed) for r in df.collect()}


def test_clean_build_passes(spark, scratch, sf0001):
    out = build.build_models(spark, sf0001, Store(spark, "build_clean", scratch), era_sources.inline_eras(spark))
    checks = _by_check(out)
    assert len(checks) == 12 and all(p for _, p in checks.values())
    assert spark.table("build_clean.song_slot_stats").count() > 0
    other = spark.newSession()  # views are in the catalog, so any session reads them
    for name, (table, spec) in staging.STAGE_SPECS.items():
        view, staged = other.table(f"build_clean.{name}"), staging.apply_spec(read_table(other, sf0001, table), spec)
        assert view.dtypes == staged.dtypes
        assert sorted(map(str, view.collect())) == sorted(map(str, staged.collect()))


@pytest.mark.parametrize("kind", ["int", "bigint", "boolean", "date"])
def test_casts_of_views_accept_the_same_texts(spark, kind):
    texts = [None, "", " 7 ", "+7", "-0", "1.5", "1", "0", "TRUE", "False", "yes", "2147483648", "99999999999999999999", "2024-02-29", "2023-02-29",
             "2024-2-9", "2024-02-29 ", " 2024-02-2", "20240229", "2024-02-29T00:00:00", "it's"]
    rows = spark.createDataFrame([(t,) for t in texts], "raw string").withColumn("ok", casts.CAST_CHECKS[kind]("raw") | F.col("raw").isNull()).cache()
    strict = F.expr(casts.strict_sql("raw", kind))
    assert all(a == b for a, b in rows.where("ok").select(casts.strict_cast("raw", kind), strict).collect())
    for bad in [r.raw for r in rows.where("not ok").collect()]:
        with pytest.raises(SparkRuntimeException, match="cannot cast raw"):
            spark.sql("SELECT :bad AS raw", {"bad": bad}).select(strict).collect()


def test_duplicate_key_skips_dependents(spark, scratch, sf0001):
    root = f"{scratch}/root"
    # Planted fault for the test: one artist row repeated.
    _copy(spark, sf0001, root, {"artists": lambda df: df.unionByName(df.limit(1))})
    store = Store(spark, "build_dup", f"{scratch}/store")
    with pytest.raises(QualityGateError):
        build.build_models(spark, root, store, era_sources.inline_eras(spark))
    out = build.build_models(spark, root, store, era_sources.inline_eras(spark), raise_on_failure=False)
    checks = _by_check(out)
    assert checks[("artists", "id", "unique")] == (1, False)
    assert checks[("stage_artists", "artist_id", "unique")] == (None, None)
    assert checks[("song_slot_stats", "song_id", "unique")] == (0, True)


def test_seed_eras_fail_the_era_check(spark, scratch, sf0001):
    valid = jobs.valid_rows(spark, sf0001)
    if valid.where(F.col("show_date") == F.lit("2002-12-31")).count() == 0:
        pytest.skip("no show on the day the two era tables differ")
    store = Store(spark, "build_seed", scratch)
    out = build.build_models(spark, sf0001, store, era_sources.read_era_seed(spark), raise_on_failure=False)
    checks = _by_check(out)
    assert checks[("setlist_report", "era", "not_null")][1] is False
    assert checks[("song_slot_stats", "song_id", "unique")] == (None, None)
    assert not spark.catalog.tableExists("build_seed.song_slot_stats")


def test_quality_gate_raises_on_null_key(spark):
    # Planted fault for the test: a NULL show id.
    shows = spark.createDataFrame([("1",), (None,), ("2",), ("2",)], "showid string")
    results = quality.evaluate_checks({"shows": shows}, [("shows", "showid", "unique"), ("shows", "showid", "not_null")])
    got = {r.check_name: (r.failures, r.passed) for r in results.collect()}
    assert got == {"unique": (1, False), "not_null": (1, False)}
    with pytest.raises(QualityGateError):
        quality.enforce(results)


def test_repeated_values_and_duplicate_rows(spark):
    songs = spark.createDataFrame([("1", "a"), ("1", "b"), ("2", "c"), (None, "d"), (None, "e")],
                                  "songid string, song string")
    rep = [(r.value, r.occurrences) for r in quality.repeated_values(songs, "songs", "songid").collect()]
    assert rep == [("1", 2)]
    dup = sorted((r.songid, r.song, r.cnt) for r in quality.duplicate_rows(songs, "songid").collect())
    assert dup == [("1", "a", 2), ("1", "b", 2)]
