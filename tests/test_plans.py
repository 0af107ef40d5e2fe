"""Plan checks: no cartesian products, no Python evaluation, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from encore import jobs

ANALYTICS = [
    "valid_rows", "slot_flags", "date_gap", "era_assignment", "song_last_played", "setlist_report",
    "song_slot_stats", "recent_shows", "song_name_variants", "attendee_setlists", "show_attendance_counts",
    "user_song_seen_counts", "user_show_history", "attendance_changes", "merge_upsert", "merge_replace_group",
    "key_list_scan", "cursor_filter", "keyset_chunk", "check_unique", "check_not_null", "duplicate_song_rows",
    "envelope_unnest", "fanout_fetch", "fanout_records", "sweep_status", "performance_gaps", "one_big_table",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ANALYTICS)
def test_no_cartesian_or_python(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in text
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_nested_loop_join_only_for_era_ranges(spark, sf0001):
    text = plan_text(jobs.era_assignment(spark, sf0001))
    assert "BroadcastNestedLoopJoin" in text
    assert "CartesianProduct" not in text


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(jobs.song_slot_stats(spark, sf0001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("reviews" not in s and "setlistnotes" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(artist_name), EqualTo(artist_name,Quill Harbor)" in text


def test_response_bodies_are_parsed_once(spark, sf0001):
    plan = jobs.envelope_unnest(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
