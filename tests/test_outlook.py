"""Forecasts held against what came after, beside simpler ones; their counts against SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from encore import jobs
from encore.operators import outlook
from encore.operators.setlist import slot_flags, valid_rows
from encore.operators.staging import stage_setlists
from encore.sources.tables import LANDED_SCHEMAS, read_table
from tests.compare import duck_rows

SYNCS = """
with syncs as (select distinct uid::bigint as uid, loaded_at from users),
found as (select uid::bigint as uid, loaded_at, list_sort(list(distinct showid)) as shows from user_attendance group by all),
numbered as (select uid, loaded_at, coalesce(shows, []) as shows, lag(coalesce(shows, [])) over (partition by uid order by loaded_at) as last
             from syncs left join found using (uid, loaded_at))
select uid, epoch_us(loaded_at) as at, last is not null as again, coalesce(shows <> last, false) as changed from numbered
"""


def test_repoll_priority(spark, sf001):
    cutoff = int(jobs.REPOLL_CUTOFF.timestamp() * 1e6)
    before, after = {}, {}
    for uid, at, again, changed in sorted(duck_rows(SYNCS, sf001)[1]):
        if at < cutoff:
            before.setdefault(uid, []).append((at, again, changed))
        elif uid in before:
            after.setdefault(uid, changed)
    found = {r.uid: r for r in jobs.repoll_priority(spark, sf001).withColumn("at", F.unix_micros("last_synced_at")).collect()}
    assert {u: (r["at"], r.syncs, r.changed_syncs) for u, r in found.items()} == {u: (s[-1][0], len(s), sum(c for *_, c in s)) for u, s in before.items()}
    assert all(0 <= r.change_probability <= 1 for r in found.values())
    repeated = [changed for s in before.values() for _, again, changed in s if again]
    constant = sum(repeated) / len(repeated)
    errors = [[(p - after[u]) ** 2 for p in (found[u].change_probability, constant)] for u in after]
    assert sum(e[0] for e in errors) < 0.95 * sum(e[1] for e in errors)


def test_next_show_forecast(spark, sf001):
    cutoff = jobs.FORECAST_CUTOFF
    valid = valid_rows(stage_setlists(read_table(spark, sf001, "setlists")))
    found = {(r.slot, r.song_id): r.probability for r in jobs.next_show_forecast(spark, sf001).collect()}
    for slot in outlook.SLOTS:
        assert math.isclose(sum(p for (s, _), p in found.items() if s == slot), 1) and min(found.values()) > 0

    def picks(rows):
        flagged = slot_flags(rows).where("song_id IS NOT NULL").collect()
        return Counter((slot, r.song_id) for r in flagged for slot, flag in outlook.SLOTS.items() if r[flag]), Counter(r.song_id for r in flagged)

    known, plays = picks(valid.where(F.col("show_date") < F.lit(cutoff)))
    later = {k: n for k, n in picks(valid.where(F.col("show_date") >= F.lit(cutoff)))[0].items() if k in found}
    totals = Counter()
    for (slot, _), n in known.items():
        totals[slot] += n

    def loss(chance):
        return sum(-n * math.log(chance(*k)) for k, n in later.items()) / sum(later.values())

    in_slot = loss(lambda slot, song: (known[slot, song] + 1) / (totals[slot] + len(plays)))
    anywhere = loss(lambda slot, song: plays[song] / sum(plays.values()))
    assert loss(lambda *k: found[k]) <= min(in_slot, anywhere) + 0.1


def test_estimates_without_rows(spark):
    users, attendance = (spark.createDataFrame([], LANDED_SCHEMAS[t]) for t in ("users", "user_attendance"))
    shows = spark.createDataFrame([("1", "2020-01-01")], "showid string, showdate string")
    valid = spark.createDataFrame([], "show_id int, song_id int, show_date date, _set string, position int")
    assert outlook.show_attendance_estimate(shows, attendance).count() == 0
    assert outlook.repoll_priority(users, attendance, jobs.REPOLL_CUTOFF).count() == 0
    assert outlook.most_played_unseen(valid, attendance).count() == 0
    assert outlook.next_show_forecast(valid, dt.date(2020, 1, 1)).count() == 0
