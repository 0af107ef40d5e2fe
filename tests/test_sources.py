"""Response parsing, the fan-out fetch and strict casts on small hand-built inputs."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from encore.functions import casts
from encore.sources import fetch, responses
from encore.sources.tables import LANDED_SCHEMAS

T0 = dt.datetime(2025, 1, 1)

# Made-up response bodies for the test: good, empty, error, HTML, cut off,
# trailing junk, a numeric uid and escaped Unicode.
REC = {"uid": "5", "showid": "1", "username": "é", "showdate": "2000-01-01", "venueid": "3", "venue": "v",
       "city": "c", "state": None, "artist_name": "Main"}
BODIES = [
    (1, "5", T0, 1, 200, json.dumps({"error": False, "error_message": "", "data": [REC, {**REC, "showid": "2"}]})),
    (2, "6", T0, 1, 200, '{"error":false,"error_message":"","data":[]}'),
    (3, "7", T0, 1, 429, '{"error":true,"error_message":"slow down"}'),
    (4, "7", T0 + dt.timedelta(seconds=2), 2, 503, "<html><body>unavailable</body></html>"),
    (5, "8", T0, 1, 200, '{"error":false,"data":[{"uid":"8"'),
    (6, "9", T0, 1, 200, '{"data":[{"uid":9,"showid":"4","username":"\\u00e9"}]} trailing'),
    (7, "9", T0 + dt.timedelta(seconds=3), 2, 200, '{"data":[{"uid":9,"showid":"4","username":"\\u00e9"}]}'),
    (8, "10", T0, 1, 404, '{"error":true,"error_message":"no such user"}'),
    (9, "11", T0, 1, 200, '{"error":false,"data":null}'),
]


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame(BODIES, LANDED_SCHEMAS["attendance_responses"])


def test_bad_responses(spark, landed):
    got = {r.response_id: r.reason for r in responses.bad_responses(landed).collect()}
    assert got == {3: "status", 4: "status", 5: "body", 6: "body", 8: "status", 9: "body"}


def test_envelope_unnest(spark, landed):
    rows = responses.envelope_unnest(landed).orderBy("response_id", "record_index").collect()
    assert [(r.response_id, r.record_index, r.showid) for r in rows] == [(1, 0, "1"), (1, 1, "2"), (7, 0, "4")]
    last = rows[-1]
    assert last.uid == "9" and last.username == "é" and last.request_uid == 9
    assert rows[0].state is None


def test_fanout_outcomes_never_treat_failure_as_empty(spark, landed):
    got = {r.uid: (r.attempts, r.final_response_id, r.outcome, r.record_count)
           for r in responses.fanout_outcomes(landed).collect()}
    assert got[5] == (1, 1, "ok", 2)
    assert got[6] == (1, 2, "empty", 0)
    assert got[7] == (2, None, "failed", None)
    assert got[8] == (1, None, "failed", None)
    assert got[9] == (2, 7, "ok", 1)
    assert got[10][2] == "failed" and got[11][2] == "failed"


def test_fanout_records_use_final_good_response(spark, landed):
    rows = responses.fanout_records(landed).collect()
    assert sorted((r.request_uid, r.record_index, r.showid) for r in rows) == [(5, 0, "1"), (5, 1, "2"), (9, 0, "4")]


class ScriptedFetch:
    """A made-up API: per key, a fixed list of (status, body) answers."""

    def __init__(self, script):
        self.script = script
        self.calls = {}

    def __call__(self, key):
        n = self.calls.get(key, 0)
        self.calls[key] = n + 1
        answers = self.script[key]
        return answers[min(n, len(answers) - 1)]


def test_attempts_retry_only_429_and_5xx():
    ok = '{"data":[]}'
    f = ScriptedFetch({"a": [(429, "x"), (500, "y"), (200, ok)], "b": [(404, "gone")], "c": [(503, "z")]})
    waits = []
    a = fetch.attempts_for("a", f, sleep=waits.append, now=lambda: T0)
    assert [r[3] for r in a] == [429, 500, 200] and [r[2] for r in a] == [1, 2, 3]
    assert waits == [1.0, 2.0]
    assert [r[3] for r in fetch.attempts_for("b", f, sleep=waits.append, now=lambda: T0)] == [404]
    c = fetch.attempts_for("c", f, max_attempts=10, sleep=lambda s: None, now=lambda: T0)
    assert len(c) == 10


def test_fetch_runs_as_tasks_and_lands(spark, scratch):
    body = json.dumps({"error": False, "data": [{"uid": "1", "showid": "9"}]})
    script = {"1": [(200, body)], "2": [(404, "{}")]}

    def fake(key):
        return script[key][0]

    keys_df = spark.createDataFrame([(1,), (2,)], "uid bigint")
    landed = fetch.fetch_once(keys_df, fake, f"{scratch}/responses", concurrency=2, base_delay=0.0)
    outcomes = {r.uid: r.outcome for r in responses.fanout_outcomes(landed).collect()}
    assert outcomes == {1: "ok", 2: "failed"}


def test_a_task_that_failed_does_not_repeat_landed_requests(spark, scratch):
    os.mkdir(f"{scratch}/asked")
    keys = spark.range(100).selectExpr("id AS uid")

    def api(key):  # made up: notes each request, and is down for key 77 until told otherwise
        if key == "77" and not os.path.exists(f"{scratch}/up"):
            raise SystemExit("worker lost")
        with open(f"{scratch}/asked/{key}", "a") as f:
            f.write("x")
        return 200, '{"data":[]}'

    with pytest.raises(Exception):
        fetch.fetch_once(keys, api, f"{scratch}/landed", concurrency=1)
    landed = spark.read.parquet(f"{scratch}/landed").count()
    assert landed and landed % fetch.LAND_ANSWERS == 0
    open(f"{scratch}/up", "w").close()
    assert fetch.fetch_once(keys, api, f"{scratch}/landed", concurrency=1).select("uid").distinct().count() == 100
    asked = [os.path.getsize(f"{scratch}/asked/{k}") for k in range(100)]
    assert asked.count(2) < fetch.LAND_ANSWERS and set(asked) <= {1, 2}
    assert fetch.fetch_once(keys, api, f"{scratch}/landed", concurrency=3).count() == 100
    assert sum(os.path.getsize(f"{scratch}/asked/{k}") for k in range(100)) == sum(asked)


def test_backoff_doubles_and_caps():
    assert [fetch.backoff_seconds(i, 2.0, 1.0, 60.0) for i in range(1, 9)] == [1, 2, 4, 8, 16, 32, 60, 60]


@pytest.mark.parametrize("text,ok", [
    (" 12 ", True), ("+5", True), ("-7", True), ("007", True), ("1.5", False), ("1e2", False), ("", False),
    ("99999999999", False), ("x", False),
])
def test_int_rules(spark, text, ok):
    got = spark.range(1).select(casts.int_ok(F.lit(text)).alias("ok")).first().ok
    assert bool(got) is ok


@pytest.mark.parametrize("text,value", [("1", True), ("TRUE", True), ("false", False), ("0", False),
                                        ("yes", None), (" 1", None)])
def test_bool_rules(spark, text, value):
    assert spark.range(1).select(casts.bool_value(F.lit(text)).alias("v")).first().v is value


@pytest.mark.parametrize("text,ok", [("1997-11-22", True), ("2021-02-30", False), ("1997", False),
                                     ("1997-11-22 10:00", False), ("1997-1-05", False), (" 997-01-01", False),
                                     ("1997/11/22", False)])
def test_date_rules(spark, text, ok):
    assert bool(spark.range(1).select(casts.date_ok(F.lit(text)).alias("ok")).first().ok) is ok


def test_strict_cast_fails_the_job(spark):
    with pytest.raises(Exception, match="cannot cast"):
        spark.range(1).select(casts.strict_int(F.lit("1.5"), "x")).collect()
    assert spark.range(1).select(casts.strict_int(F.lit(None).cast("string"), "x").alias("v")).first().v is None


def test_payload_files_are_read_whole(spark, scratch):
    spark.createDataFrame([('{"data":\n[]}',)], "body string").write.text(f"{scratch}/payloads")
    assert [p.body for p in fetch.read_landed_payloads(spark, f"{scratch}/payloads").collect()] == ['{"data":\n[]}\n']
