"""Tables built from fetched responses, on small bodies made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from encore.operators import setlist
from encore.plans import loads
from encore.sources.responses import child_rows
from encore.sources.tables import LANDED_SCHEMAS

DAY = dt.datetime(2026, 1, 1, 4, tzinfo=dt.timezone.utc)


def test_child_tables_take_any_list_of_whole_objects(spark):
    bodies = {
        1: '{"data":[{"a":1,"b":null},{"a":"x"}],"notes":["n",7,null],"total":3}\n',
        2: '{"data":[]}',
        3: '{"data":[{"a":1}]}{"x":1}',
        4: '{"data":[{"a":',
        5: '[{"a":1}]',
        6: None,
    }
    rows = spark.createDataFrame(list(bodies.items()), "response_id bigint, body string")
    got = sorted(tuple(r) for r in child_rows(rows, "visits").collect())
    assert got == sorted([
        ("visits__data", 1, 0, "a", "1"), ("visits__data", 1, 0, "b", None), ("visits__data", 1, 1, "a", "x"),
        ("visits__notes", 1, 0, "value", "n"), ("visits__notes", 1, 1, "value", "7"), ("visits__notes", 1, 2, "value", None),
    ])


def _snapshots(spark, rows):
    # rows: (resource, day, status, records or None for a body that was cut off)
    landed = [(i, resource, DAY + dt.timedelta(days=day), status, '{"data":[' if data is None else json.dumps({"data": data}))
              for i, (resource, day, status, data) in enumerate(rows)]
    return spark.createDataFrame(landed, LANDED_SCHEMAS["snapshot_responses"])


def test_snapshots_replace_all_tables_or_none(spark, scratch):
    store = loads.Store(spark, "test_fetched_catalogue", scratch)
    tables = ["artists", "venues"]

    def load(rows):
        cells = loads.fetched_snapshot_load(store, _snapshots(spark, rows), tables).collect()
        return sorted((r.table_name, r.record_index, r.value) for r in cells if r.column_name in ("id", "venueid"))

    assert load([("artists", 0, 200, None), ("venues", 0, 200, [{"venueid": "5"}])]) == []
    whole = [("artists", 0, 200, [{"id": "1"}, {"id": "1"}]), ("artists", 0, 503, [{"id": "9"}]), ("venues", 0, 200, [{"venueid": 5}])]
    first = [("artists", 0, "1"), ("artists", 1, "1"), ("venues", 0, "5")]
    assert load(whole) == first
    assert load([*whole, ("artists", 1, 200, [{"id": "2"}]), ("venues", 1, 500, [])]) == first
    assert load([("artists", 1, 200, [{"id": "2"}])]) == first
    assert load([*whole, ("artists", 1, 200, [{"id": "2"}]), ("venues", 1, 200, [])]) == [("artists", 0, "2")]


def test_transitions_count_ties_and_skip_gaps(spark):
    day = dt.date(2020, 1, 1)
    rows = [(1, "1", 1, 10, day), (1, "1", 2, 20, None), (1, "1", 2, 20, day), (1, "1", 4, 30, day),
            (1, "2", 3, 40, day), (2, "1", 1, 10, None), (2, "1", 2, 10, None), (2, "1", 3, None, day)]
    valid = spark.createDataFrame(rows, "show_id int, _set string, position int, song_id int, show_date date")
    got = sorted((r.song_id, r.next_song_id, r.times, round(r.share, 4), r.last_date) for r in setlist.song_transitions(valid).collect())
    assert got == [(10, 10, 1, 0.3333, None), (10, 20, 2, 0.6667, day)]
