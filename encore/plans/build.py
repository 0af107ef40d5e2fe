"""Model build: staging views, intermediate and reporting tables, gated by checks.

Order and gating:

1. raw key checks (unique and not null on artists.id, shows.showid,
   venues.venueid, setlists.uniqueid)
2. staging models as catalog views, each when the raw checks of its table passed; ``stage_artists.artist_id`` checked when the raw
   artists checks passed
3. ``date_gap`` and ``song_last_played`` (tables) from valid setlist rows, when the raw setlists checks passed
4. ``setlist_report`` (table) from the published ``date_gap``; its ``era`` is
   checked not null
5. ``song_slot_stats`` (table) from the published report, when the era check
   passed; its ``song_id`` is checked unique

A model downstream of a failed check is not built and its checks report NULL.
Function calls give the dependency order, so no DAG runner is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators import quality, setlist, staging
from encore.operators.quality import QualityGateError
from encore.plans import sinks
from encore.plans.loads import Store
from encore.sources.tables import read_table, table_path

RESULT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])

RAW_CHECKS = [("artists", "id"), ("shows", "showid"), ("venues", "venueid"), ("setlists", "uniqueid")]


def _collect(results: DataFrame) -> list[tuple]:
    # One row per declared check: bounded by the number of checks, not the data.
    return [(r["model"], r["column_name"], r["check_name"], int(r["failures"]), bool(r["passed"]))
            for r in results.collect()]


def _run(df: DataFrame, model: str, column: str, check: str) -> tuple:
    return _collect(quality.check_results(df, model, column, [check], "model"))[0]


def _skipped(model: str, column: str, check: str) -> tuple:
    return (model, column, check, None, None)


def build_models(spark: SparkSession, root: str, store: Store, eras: DataFrame,
                 raise_on_failure: bool = True) -> DataFrame:
    """Build every model under ``store`` and return one row per check.

    Raises ``QualityGateError`` after the build when any check failed (and
    ``raise_on_failure``); the result rows are attached to the error.
    """
    raw = {t: read_table(spark, root, t) for t in ["artists", "shows", "songs", "venues", "setlists"]}
    results: list[tuple] = []
    ok: dict[str, bool] = {}
    raw_checks = [(t, c, k) for t, c in RAW_CHECKS for k in ("unique", "not_null")]
    for r in _collect(quality.evaluate_checks(raw, raw_checks, "model")):
        results.append(r)
        ok[r[0]] = ok.get(r[0], True) and r[4]

    for name, (table, spec) in staging.STAGE_SPECS.items():
        if ok.get(table, True):
            sinks.publish_view(spark, store.name(name), staging.spec_sql(table_path(root, table), spec))
        else:
            spark.sql(f"DROP VIEW IF EXISTS {store.name(name)}")  # an earlier build's view would hide the failure

    if ok["artists"]:
        staged = store.read("stage_artists")
        results += _collect(quality.check_results(staged, "stage_artists", "artist_id", ["unique", "not_null"],
                                                  "model"))
    else:
        results += [_skipped("stage_artists", "artist_id", "unique"),
                    _skipped("stage_artists", "artist_id", "not_null")]

    report_ok = False
    if ok["setlists"]:
        valid = setlist.valid_rows(store.read("stage_setlists"))
        store.replace("date_gap", setlist.date_gap(valid))
        store.replace("song_last_played", setlist.song_last_played(valid))
        store.replace("setlist_report", setlist.setlist_report(valid, eras, store.read("date_gap")))
        era_check = _run(store.read("setlist_report"), "setlist_report", "era", "not_null")
        results.append(era_check)
        report_ok = era_check[4]
    else:
        results.append(_skipped("setlist_report", "era", "not_null"))

    if report_ok:
        store.replace("song_slot_stats", setlist.song_slot_stats(store.read("setlist_report")))
        results.append(_run(store.read("song_slot_stats"), "song_slot_stats", "song_id", "unique"))
    else:
        results.append(_skipped("song_slot_stats", "song_id", "unique"))

    store.replace("_build_checks", spark.createDataFrame(results, RESULT_SCHEMA))
    out = store.read("_build_checks")
    failed = [r for r in results if r[4] is not True]
    if failed and raise_on_failure:
        raise QualityGateError(failed)
    return out.select(*RESULT_SCHEMA.fieldNames()).orderBy(F.col("model"), F.col("column_name"), F.col("check_name"))
