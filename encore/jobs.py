"""Published queries: one ``(spark, root)`` function per query.

``root`` is the folder that holds the landed tables (``<root>/<table>.parquet``).
Each function reads what it needs, runs the operators and returns a DataFrame;
jobs with side effects write under a fresh folder below the session's shared
checkpoint folder.  Incremental jobs also take a ``store`` and then continue from
the tables, cursors and sweep log in it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import concert
from encore.functions.casts import utc_day
from encore.operators import attendance, keys, merge, outlook, quality, setlist, staging, sweeps
from encore.operators.joins import materialize
from encore.plans import build, loads, sinks, snapshots
from encore.plans import sweep as sweeps_plan
from encore.plans.keyed import Change
from encore.session import work_dir
from encore.sources import eras as era_sources
from encore.sources import responses
from encore.sources.tables import read_table, schema_of
from encore.streaming import merge as stream_merge

# Parameters of the development and incremental queries as published.
DAILY_CURSOR = 600
SWEEP_WATERMARK = 600
CHUNK_SIZE = 500
DEV_USER_LIMIT = 100
SAMPLE_ROWS = 10
DEV_SNAPSHOT_LIMIT = 50
#: Raw responses are kept for the loads since then.
RESPONSES_SINCE = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
#: What had landed when the first of two daily loads ran.
FIRST_LOAD_UNTIL = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
FETCHED_SNAPSHOTS = ["artists", "songs", "venues"]
#: Estimates use what was known before then, so that they can be held against what came after.
REPOLL_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
FORECAST_CUTOFF = dt.date(2020, 1, 1)
SHOWS_MARK = dt.datetime(2026, 1, 1, 0, 0, 0)


# --- staging ---------------------------------------------------------------

def stage_artists(spark: SparkSession, root: str) -> DataFrame:
    """Typed artist id and the two text columns."""
    return staging.stage_artists(read_table(spark, root, "artists"))


def stage_shows(spark: SparkSession, root: str) -> DataFrame:
    """Shows with integer ids and date parts, a boolean exclusion flag and a date."""
    return staging.stage_shows(read_table(spark, root, "shows"))


def stage_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs renamed, last-played date typed, source play count dropped."""
    return staging.stage_songs(read_table(spark, root, "songs"))


def stage_venues(spark: SparkSession, root: str) -> DataFrame:
    """Venues with an integer id and renamed text columns."""
    return staging.stage_venues(read_table(spark, root, "venues"))


def stage_setlists(spark: SparkSession, root: str) -> DataFrame:
    """Setlists as 38 typed, renamed columns."""
    return staging.stage_setlists(read_table(spark, root, "setlists"))


# --- setlist analytics -----------------------------------------------------

def _valid(spark: SparkSession, root: str) -> DataFrame:
    return setlist.valid_rows(stage_setlists(spark, root))


def valid_rows(spark: SparkSession, root: str) -> DataFrame:
    """The headline artist's staged rows that are not excluded."""
    return _valid(spark, root)


def slot_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each valid row flagged as show, second-set or encore opener, or encore."""
    flagged = setlist.slot_flags(_valid(spark, root))
    return flagged.select("unique_id", "show_id", "show_date", "song_id", "song", "_set", "position",
                          *setlist.FLAG_COLUMNS)


def date_gap(spark: SparkSession, root: str) -> DataFrame:
    """For each valid date, the number of distinct later valid dates."""
    return setlist.date_gap(_valid(spark, root))


def era_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Each valid date in its era by the inline era table."""
    return setlist.era_assignment(_valid(spark, root), era_sources.inline_eras(spark))


def song_last_played(spark: SparkSession, root: str) -> DataFrame:
    """Per song id: names, last and first date, play count, dates since last play."""
    return setlist.song_last_played(_valid(spark, root))


def _report(spark: SparkSession, root: str, seed_eras: bool = False) -> DataFrame:
    eras = era_sources.read_era_seed(spark) if seed_eras else era_sources.inline_eras(spark)
    return setlist.setlist_report(_valid(spark, root), eras)


def setlist_report(spark: SparkSession, root: str) -> DataFrame:
    """Every valid performance with recency, era and slot flags, newest first."""
    return setlist.sort_report(_report(spark, root))


def setlist_report_seed_eras(spark: SparkSession, root: str) -> DataFrame:
    """The setlist report with eras from the CSV seed."""
    return setlist.sort_report(_report(spark, root, seed_eras=True))


def song_slot_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per song: play figures and, for four slots, ever/count/first/last/gap."""
    valid = _valid(spark, root)
    return setlist.song_slot_stats(setlist.dated_rows(valid, valid, era_sources.inline_eras(spark)))


def recent_shows(spark: SparkSession, root: str) -> DataFrame:
    """Running order of the three newest valid dates."""
    return setlist.recent_shows(_valid(spark, root))


def song_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Song ids that appear under several names among valid rows."""
    return setlist.song_name_variants(_valid(spark, root))


def performance_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each valid performance with the song's previous play date and the show dates since."""
    return setlist.performance_gaps(_valid(spark, root))


def song_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Which song follows which within a set: how often, in what share of cases and when last."""
    return setlist.song_transitions(_valid(spark, root))


def one_big_table(spark: SparkSession, root: str) -> DataFrame:
    """Every reported performance beside its song's play and slot statistics."""
    valid = _valid(spark, root)
    eras = era_sources.inline_eras(spark)
    gaps = materialize(setlist.date_gap(valid))
    report = setlist.setlist_report(valid, eras, gaps)
    stats = setlist.song_slot_stats(setlist.dated_rows(valid, valid, eras, gaps))
    return setlist.performance_with_song_stats(report, stats)


def longest_unopened(spark: SparkSession, root: str) -> DataFrame:
    """Songs that have gone longest without opening a show (flagship report)."""
    stats = song_slot_stats(spark, root)
    return stats.orderBy(F.col("gap_opener").desc_nulls_last(), F.col("song_id").asc_nulls_last())


# --- attendance analytics --------------------------------------------------

def _current(spark: SparkSession, root: str) -> DataFrame:
    return attendance.current_attendance(read_table(spark, root, "user_attendance"))


def attendee_setlists(spark: SparkSession, root: str) -> DataFrame:
    """Every raw performance beside every attendee of its show; unattended kept."""
    return attendance.attendee_setlists(read_table(spark, root, "setlists"), _current(spark, root))


def show_attendance_counts(spark: SparkSession, root: str) -> DataFrame:
    """Attendees per show from current attendance."""
    return attendance.show_attendance_counts(read_table(spark, root, "shows"), _current(spark, root))


def show_attendance_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Known attendees of each show beside how many users were synced since it."""
    return attendance.show_attendance_coverage(read_table(spark, root, "shows"), _current(spark, root),
                                               read_table(spark, root, "users"), read_table(spark, root, "sweep_log"))


def user_song_seen_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user and song: performances and shows seen, and when last."""
    return attendance.user_song_seen_counts(_valid(spark, root), _current(spark, root))


def user_show_history(spark: SparkSession, root: str) -> DataFrame:
    """Per user: shows attended, first and last show date, headline shows."""
    return attendance.user_show_history(_current(spark, root))


def attendance_changes(spark: SparkSession, root: str) -> DataFrame:
    """Shows each refetch added to or removed from a user's history."""
    return attendance.attendance_changes(read_table(spark, root, "user_attendance"))


def most_played_unseen(spark: SparkSession, root: str) -> DataFrame:
    """For each user, the ten most played songs they have never seen live."""
    return outlook.most_played_unseen(_valid(spark, root), read_table(spark, root, "user_attendance"))


def show_attendance_estimate(spark: SparkSession, root: str) -> DataFrame:
    """How many attendees each show of the last year will have a year on."""
    return outlook.show_attendance_estimate(read_table(spark, root, "shows"), read_table(spark, root, "user_attendance"))


def repoll_priority(spark: SparkSession, root: str) -> DataFrame:
    """Per user: when they were last synced, and how likely the next sync changes their history."""
    return outlook.repoll_priority(read_table(spark, root, "users"), read_table(spark, root, "user_attendance"), REPOLL_CUTOFF)


def next_show_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Which song opens the next show, its second set and its encore, with what probability."""
    return outlook.next_show_forecast(_valid(spark, root), FORECAST_CUTOFF)


# --- merges ----------------------------------------------------------------

def _numeric_users(spark: SparkSession, root: str) -> DataFrame:
    return attendance.with_numeric_uid(read_table(spark, root, "users"))


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """All user listings upserted by uid into an empty target, newest load winning."""
    users = _numeric_users(spark, root)
    return merge.upsert(users.limit(0), users, ["uid"], "loaded_at")


def merge_replace_group(spark: SparkSession, root: str) -> DataFrame:
    """All attendance fetches applied as per-user group replacements to an empty target."""
    rows = attendance.with_numeric_uid(read_table(spark, root, "user_attendance"))
    return merge.replace_groups(rows.limit(0), rows, ["uid"], "loaded_at", ["showid"])


# --- keys ------------------------------------------------------------------

def key_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """Distinct user ids as numbers in ascending order."""
    return keys.sorted_keys(read_table(spark, root, "users"))


def cursor_filter(spark: SparkSession, root: str) -> DataFrame:
    """User ids past the stored mark, with the next mark."""
    return keys.cursor_filter(keys.key_list(read_table(spark, root, "users")), DAILY_CURSOR)


def keyset_chunk(spark: SparkSession, root: str) -> DataFrame:
    """The next chunk of user ids above the sweep watermark, and whether it is final."""
    return keys.keyset_chunk(keys.key_list(read_table(spark, root, "users")), SWEEP_WATERMARK, CHUNK_SIZE)


def top_n_users(spark: SparkSession, root: str) -> DataFrame:
    """The lowest user ids, as a development limit."""
    return keys.top_n(keys.key_list(read_table(spark, root, "users")), DEV_USER_LIMIT)


def sample_rows(spark: SparkSession, root: str) -> DataFrame:
    """Any few setlist rows, for a quick look."""
    return read_table(spark, root, "setlists").limit(SAMPLE_ROWS)


def sweep_status(spark: SparkSession, root: str) -> DataFrame:
    """Progress, watermark and completion of each attendance sweep."""
    return sweeps.sweep_status(read_table(spark, root, "sweep_log"))


# --- quality ---------------------------------------------------------------

def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values in columns that must be unique (and in users.uid)."""
    parts = [quality.repeated_values(read_table(spark, root, t), t, c) for t, c in concert.UNIQUE_PROBE_COLUMNS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every catalogue column, one pass per table."""
    required: dict[str, set[str]] = {}
    for t, c in concert.RAW_KEY_CHECKS:
        required.setdefault(t, set()).add(c)
    parts = [quality.null_profile(read_table(spark, root, t), t, required.get(t)) for t in concert.CATALOGUE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_song_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every song row whose song id is listed more than once."""
    return quality.duplicate_rows(read_table(spark, root, "songs"), "songid")


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Declared unique and not-null checks on the raw catalogue keys."""
    tables = {t: read_table(spark, root, t) for t, _ in concert.RAW_KEY_CHECKS}
    checks = [(t, c, k) for t, c in concert.RAW_KEY_CHECKS for k in ("unique", "not_null")]
    return quality.evaluate_checks(tables, checks)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate the raw catalogue checks and raise if any fails."""
    results = materialize(quality_checks(spark, root))
    quality.enforce(results)
    return results


def stage_cast_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw values that the staging casts would reject."""
    parts = []
    for _, (table, spec) in staging.STAGE_SPECS.items():
        raw = read_table(spark, root, table)
        parts.append(quality.cast_violations(raw, table, staging.cast_checks(spec), raw.columns[0]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    store = _store(spark, "quarantine")
    store.replace("cast_violations", out)
    return store.read("cast_violations")


# --- responses -------------------------------------------------------------

def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "attendance_responses")


def bad_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses with a failed status or a body that is not a complete envelope, quarantined."""
    store = _store(spark, "quarantine")
    store.replace("bad_responses", responses.bad_responses(_responses(spark, root)))
    return store.read("bad_responses")


def envelope_unnest(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of each good response."""
    return responses.envelope_unnest(_responses(spark, root))


def fanout_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Per requested user: attempts, final good response and outcome."""
    return responses.fanout_outcomes(_responses(spark, root))


def fanout_records(spark: SparkSession, root: str) -> DataFrame:
    """The records of each user's final good response."""
    return responses.fanout_records(_responses(spark, root))


def attendance_fetch_load(spark: SparkSession, root: str) -> DataFrame:
    """Landed fan-out responses applied as per-user replacements of attendance.

    Each requested user's final good response replaces that user's rows; a
    user whose fetch failed keeps its rows, and one whose history came back
    empty keeps them too unless refreshed users are deleted.
    """
    rows, _ = responses.fetched_attendance(_responses(spark, root))
    store = _store(spark, "fetch_load")
    store.keyed.merge({"user_attendance": loads.attendance_change(materialize(rows))})
    return store.read("user_attendance")


def child_table_split(spark: SparkSession, root: str) -> DataFrame:
    """The lists nested in landed responses as child tables, a folder for each."""
    folder = work_dir(spark, "children")
    responses.child_rows(_responses(spark, root), "user_attendance").write.partitionBy("child_table").parquet(folder)
    schema = "child_table string, response_id bigint, list_index int, column_name string, value string"
    return spark.read.schema(schema).parquet(folder).select("child_table", "response_id", "list_index", "column_name", "value")


def snapshot_fetch_load(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue tables after the last day on which every snapshot arrived complete, cell by cell."""
    return loads.fetched_snapshot_load(_store(spark, "fetched_catalogue"), read_table(spark, root, "snapshot_responses"), FETCHED_SNAPSHOTS)


def snapshot_request_load(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue requested once on each day of the landed answers, which stand in for the server: how every run ended."""
    landed = read_table(spark, root, "snapshot_responses").withColumn("day", utc_day("requested_at"))
    store, rows = _store(spark, "requested_catalogue"), []
    for (day,) in landed.select("day").distinct().orderBy("day").collect():  # one run for each day
        send = snapshots.replaying(landed.where(F.col("day") == F.lit(day)))
        ended = snapshots.snapshot_request_load(store, FETCHED_SNAPSHOTS, send, store.folder(f"_answers/{day}"), sleep=lambda seconds: None)
        rows += [(day, *astuple(arrival)) for arrival in ended]
    return spark.createDataFrame(rows, "run_date date, table_name string, attempts bigint, response_id bigint, arrived boolean, row_count bigint")


def sweep_state(spark: SparkSession, root: str) -> DataFrame:
    """The state row from which the next attendance sweep run starts."""
    return sweeps.next_run_state(read_table(spark, root, "sweep_log"))


def attendance_response_merge(spark: SparkSession, root: str) -> DataFrame:
    """Attendance as it stood before the last loads, with their raw responses applied to it.

    Users whose fetch failed or returned nothing keep their rows.
    """
    store = _store(spark, "responses")
    rows = attendance.with_numeric_uid(read_table(spark, root, "user_attendance")).where(F.col("loaded_at") < F.lit(RESPONSES_SINCE))
    store.keyed.merge({"user_attendance": loads.attendance_change(rows)})
    delivered = materialize(responses.delivered_histories(read_table(spark, root, "load_responses")))
    store.keyed.merge({"user_attendance": Change(delivered, "uid", responses.with_histories, settle=responses.last_histories)})
    columns = ["uid", "showid", *[c for c in rows.columns if c not in ("uid", "showid", "loaded_at")], "loaded_at"]
    return store.read("user_attendance").select(*columns)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of every landed table."""
    parts = [read_table(spark, root, t).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(t).alias("table_name"), "row_count") for t in concert.ALL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- loads and writes ------------------------------------------------------

def _store(spark: SparkSession, name: str) -> loads.Store:
    folder = work_dir(spark, name)
    return loads.Store(spark, f"{name}_{uuid.uuid4().hex[:10]}", folder)


def core_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace the five catalogue tables with their landed snapshots."""
    return loads.snapshot_load(spark, root, _store(spark, "catalogue"))


def limited_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Development load: at most N rows of each catalogue snapshot replace each table."""
    return loads.snapshot_load(spark, root, _store(spark, "catalogue_dev"), limit=DEV_SNAPSHOT_LIMIT)


def shows_cursor_refresh(spark: SparkSession, root: str, store: loads.Store | None = None) -> DataFrame:
    """Shows edited after the stored mark, merged into the shows table by showid."""
    store = store or _store(spark, "shows_refresh")
    stored = store.load_cursor("shows_updated_at")
    mark = dt.datetime.fromisoformat(stored) if stored else SHOWS_MARK
    return loads.cursor_refresh(store, read_table(spark, root, "shows"), "shows", "showid", mark, "shows_updated_at")


def user_daily_load(spark: SparkSession, root: str, store: loads.Store | None = None) -> DataFrame:
    """New users above the stored uid cursor: their fetched attendance."""
    if store is None:
        store = _store(spark, "daily_users")
        store.store_cursor("daily_uid", str(DAILY_CURSOR), loads.utc_now())
    return loads.daily_user_load(store, read_table(spark, root, "users"), read_table(spark, root, "user_attendance"))


def user_load_continued(spark: SparkSession, root: str) -> DataFrame:
    """Two daily user loads on one target: attendance after both, with the run that loaded it.

    The first sees what had landed by ``FIRST_LOAD_UNTIL``; the second continues from the
    stored cursor, so it loads newer accounts only.
    """
    store = _store(spark, "continued_users")
    users, rows = read_table(spark, root, "users"), read_table(spark, root, "user_attendance")
    landed = F.col("loaded_at") < F.lit(FIRST_LOAD_UNTIL)
    loads.daily_user_load(store, users.where(landed), rows.where(landed))
    reached = store.load_cursor("daily_uid")
    loads.daily_user_load(store, users, rows)
    run = F.when(F.col("uid") <= F.lit(reached).cast("bigint"), 1).otherwise(2)
    fields = [c for c in rows.columns if c not in ("uid", "showid")]
    return store.read("user_attendance").select("uid", "showid", run.alias("run"), *fields)


def user_full_resync(spark: SparkSession, root: str, store: loads.Store | None = None) -> DataFrame:
    """Every user's attendance refetched and replaced in one run."""
    store = store or _store(spark, "full_resync")
    return loads.full_resync(store, read_table(spark, root, "users"), read_table(spark, root, "user_attendance"))


def attendance_chunked_sweep(spark: SparkSession, root: str, store: loads.Store | None = None) -> DataFrame:
    """A full chunked attendance sweep, from scratch or from where the one in ``store`` stopped: its log rows."""
    result = sweeps_plan.run_sweep(store or _store(spark, "sweep"), read_table(spark, root, "users"),
                                   read_table(spark, root, "user_attendance"), chunk_size=CHUNK_SIZE)
    return result.log_rows


def attendance_sweep_resume(spark: SparkSession, root: str) -> DataFrame:
    """Resume the sweep recorded in the landed sweep log: the log rows appended."""
    result = sweeps_plan.run_sweep(_store(spark, "sweep_resume"), read_table(spark, root, "users"),
                                   read_table(spark, root, "user_attendance"), chunk_size=CHUNK_SIZE,
                                   prior_log=read_table(spark, root, "sweep_log"))
    return result.log_rows


def model_build(spark: SparkSession, root: str) -> DataFrame:
    """Build all models and report the twelve declared checks."""
    return build.build_models(spark, root, _store(spark, "models"), era_sources.inline_eras(spark))


def attendee_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every performance beside each attendee as one JSON object per row, in Parquet files that replace those in ``folder``."""
    return sinks.export_json_parquet(attendee_setlists(spark, root), folder or work_dir(spark, "attendee_export"))


def publish_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Copy all nine landed tables to a second database, replacing what is there."""
    tables = {t: read_table(spark, root, t) for t in concert.ALL_TABLES}
    folder = work_dir(spark, "published")
    return sinks.publish_tables(spark, tables, f"published_{uuid.uuid4().hex[:10]}", folder)


def write_replace(spark: SparkSession, root: str) -> DataFrame:
    """The setlists snapshot written twice to one table; the table after the second write."""
    store = _store(spark, "replace")
    snapshot = read_table(spark, root, "setlists")
    store.replace("setlists", snapshot)
    store.replace("setlists", snapshot)
    return store.read("setlists")


def write_append(spark: SparkSession, root: str) -> DataFrame:
    """The sweep log appended batch by batch (one per sweep) to an empty table."""
    target = work_dir(spark, "append")
    sinks.append_batches(read_table(spark, root, "sweep_log"), target, "sweep_started_at")
    return sinks.read_batches(spark, target)


def _stream_source(root: str, table: str) -> str:
    # A glob, so the file stream accepts a landed file as well as a folder of files.
    return f"{root.rstrip('/')}/{table}.parquet*"


def users_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Landed user listings streamed into the users target, newest listing per uid."""
    folder = work_dir(spark, "users_stream")
    return stream_merge.users_stream_upsert(spark, _stream_source(root, "users"), schema_of("users"),
                                            f"{folder}/users", f"{folder}/_checkpoint")


def attendance_stream_merge(spark: SparkSession, root: str) -> DataFrame:
    """Landed attendance streamed into the attendance target, replacing rows per user."""
    folder = work_dir(spark, "attendance_stream")
    return stream_merge.attendance_stream_merge(spark, _stream_source(root, "user_attendance"),
                                                schema_of("user_attendance"), f"{folder}/user_attendance",
                                                f"{folder}/_checkpoint")
