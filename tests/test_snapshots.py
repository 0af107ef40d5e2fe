"""Snapshots from request to table, against an API made up for these tests."""

from __future__ import annotations

import json
import os

import pytest

from encore.plans import loads, snapshots

CATALOGUE = {"artists": [{"id": str(i), "artist": f"A{i}"} for i in range(7)], "venues": [{"venueid": 1, "venuename": "V"}] * 2}


@pytest.fixture
def store(spark, scratch):
    return loads.Store(spark, f"requested_{os.path.basename(scratch).replace('-', '_')}", scratch)


def run(store, api, name, **options):
    waits = []
    ended = snapshots.snapshot_request_load(store, list(CATALOGUE), snapshots.asking(api, **options), f"{store.location}/{name}", max_attempts=4, sleep=waits.append)
    return [(a.attempts, a.arrived, a.row_count) for a in ended], waits


def test_a_run_retries_lands_and_replaces_all_tables(store, scratch):
    def api(resource, params):
        assert params["key"] == "x"
        with open(f"{scratch}/asked-{resource}", "a") as f:
            f.write("x")
        if resource == "venues" and os.path.getsize(f"{scratch}/asked-{resource}") < 3:
            return 503, "<html>down</html>"
        return 200, json.dumps({"data": CATALOGUE[resource][: params.get("limit")]}) + "\n"

    assert run(store, api, "one", params={"key": "x"}, limit=3) == ([(1, True, 3), (3, True, 2)], [1.0, 2.0])
    assert [r.id for r in store.read("artists").collect()] == ["0", "1", "2"]
    assert {t for _, t in store.read("venues").dtypes} == {"string"}
    landed = store.spark.read.parquet(f"{scratch}/one")
    assert sorted((r.resource, r.attempt, r.status_code) for r in landed.collect()) == [("artists", 1, 200), ("venues", 1, 503), ("venues", 2, 503), ("venues", 3, 200)]
    assert os.path.getsize(f"{scratch}/asked-artists") == 1


@pytest.mark.parametrize("answer,attempts", [((500, "x"), 4), ((404, "{}"), 1), ((200, '{"data":[{"venueid":'), 1), (None, 4)])
def test_a_failed_run_keeps_all_tables(store, answer, attempts):
    def api(resource, params, failing=False):
        if failing and resource == "venues":
            return answer or {}["no answer"]
        return 200, json.dumps({"data": CATALOGUE[resource][: 1 if failing else None]})

    assert run(store, api, "good")[0] == [(1, True, 7), (1, True, 2)]
    assert run(store, lambda r, p: api(r, p, failing=True), "bad")[0] == [(1, True, 7), (attempts, False, 2)]


def test_landed_answers_can_be_replayed(store, spark):
    rows = [(1, "artists", 10, 200, '{"data":[{"id":"1"}]}'), (3, "venues", 12, 200, '{"data":[]}'), (2, "venues", 11, 429, "")]
    landed = spark.createDataFrame(rows, "response_id long, resource string, requested_at int, status_code int, body string")
    ended = snapshots.snapshot_request_load(store, ["artists", "venues", "songs"], snapshots.replaying(landed), f"{store.location}/again", sleep=lambda s: None)
    assert [(a.attempts, a.response_id, a.arrived, a.row_count) for a in ended] == [(1, 1, True, 0), (2, 3, True, 0), (0, None, False, 0)]
