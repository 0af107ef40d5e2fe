"""Resumable full attendance sweep in chunks of users in numeric uid order.

The keys are listed once per invocation and the bounds of every remaining
chunk come from one distributed pass (``keys.chunk_bounds``): only those
bounds, one row per chunk, reach the driver.  The rows of all chunks that a run may
get to are written first, in one pass over the source, to files by uid range that no reader
sees.  Each chunk is then one commit to the keyed tables that the daily load fills too: its
users, their attendance and its log row become visible together.  Such a commit writes one
small file, so its time does not depend on the size of the tables.

The watermark of a sweep is the greatest ``chunk_end_uid`` logged under its
start time, so data and watermark advance together, and a killed run loses
at most the chunk it was at.

Before each chunk, a run stops when ``max_chunks`` chunks ran or when elapsed
time plus 1.5 times the last chunk's time would exceed the budget.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators import attendance, keys
from encore.operators.joins import materialize
from encore.operators.sweeps import next_run_state
from encore.plans.keyed import Note, Take
from encore.plans.loads import Store, attendance_change, user_change, utc_now
from encore.sources.tables import LANDED_SCHEMAS

LOG_SCHEMA = LANDED_SCHEMAS["sweep_log"]
LOG, LOG_KEY = "sweep_log", "sweep_started_at"


@dataclass
class SweepResult:
    log_rows: DataFrame          # the log rows this run appended
    completed: bool              # whether the sweep finished in this run
    watermark: int | None        # None once the sweep is complete
    last_completed_at: dt.datetime | None = None  # of this sweep or an earlier one


def sweep_log(store: Store) -> DataFrame:
    """The log rows of all chunks that were committed to ``store``."""
    if store.keyed.exists(LOG):
        return store.keyed.read(LOG, LOG_KEY)
    return store.spark.createDataFrame([], LOG_SCHEMA)


def log_note(row: tuple) -> Note:
    """Add a row to the log, under the second at which its sweep started."""
    zoned = [v.replace(tzinfo=v.tzinfo or dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in row]
    cells = {f.name: v.isoformat() if isinstance(v, dt.datetime) else v for f, v in zip(LOG_SCHEMA, zoned)}
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA)
    return Note(schema, json.dumps(cells), int(zoned[0].timestamp()), LOG_KEY)


def should_stop(chunks_done: int, max_chunks: int, elapsed: float, last_chunk: float | None,
                budget_seconds: float) -> bool:
    """Stop before the next chunk at ``max_chunks`` or when it would overrun the budget.

    ``0`` disables either limit.  The estimate for the next chunk is 1.5 times
    the last chunk's time.
    """
    if max_chunks and chunks_done >= max_chunks:
        return True
    if budget_seconds and last_chunk is not None and elapsed + 1.5 * last_chunk > budget_seconds:
        return True
    return False


def run_sweep(
    store: Store,
    users: DataFrame,
    attendance_rows: DataFrame,
    chunk_size: int = 500,
    max_chunks: int = 0,
    time_budget_minutes: float = 100.0,
    prior_log: DataFrame | None = None,
    clock: Callable[[], float] = time.monotonic,
    now: Callable[[], dt.datetime] = utc_now,
) -> SweepResult:
    """Run (or resume) a chunked sweep over all users into the tables of ``store``.

    ``prior_log`` adds log rows written elsewhere (for example a landed log)
    to the state the run resumes from.  Returns the log rows appended here.
    """
    spark = store.spark
    started_run, run_started_at = clock(), now()
    key_df = materialize(keys.key_list(users))
    if key_df.isEmpty():
        return SweepResult(spark.createDataFrame([], LOG_SCHEMA), False, None)

    log = sweep_log(store)
    if prior_log is not None:
        log = prior_log.select(*LOG_SCHEMA.fieldNames()).unionByName(log)
    # Times as microseconds, which no time zone of the session or of this process can shift.
    state = next_run_state(log).select(F.unix_micros(LOG_KEY), "watermark_uid", F.unix_micros("last_sweep_completed_at")).first()
    sweep_at, last_completed_at = (None if t is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=t) for t in (state[0], state[2]))
    sweep_at, watermark = sweep_at or run_started_at, int(state[1])

    # One row per remaining chunk: bounded by the number of chunks.
    plan = [(int(r["chunk_start"]), int(r["chunk_end"]), int(r["keys"]), bool(r["is_final"]))
            for r in keys.chunk_bounds(key_df, watermark, chunk_size).orderBy("chunk").collect()]

    def appended() -> DataFrame:
        return sweep_log(store).where(F.unix_micros("recorded_at") >= F.unix_micros(F.lit(run_started_at)))

    if not plan:
        store.keyed.merge({LOG: log_note((sweep_at, None, None, 0, True, now()))})
        return SweepResult(appended(), True, None, run_started_at)

    reach = plan[:max_chunks] if max_chunks else plan
    first, last = watermark + 1, reach[-1][1]
    listed, fetched = (attendance.with_numeric_uid(df).where(F.col("uid").between(first, last)) for df in (users, attendance_rows))
    wanted = key_df.where(F.col("uid").between(first, last))
    prepared = store.keyed.prepare({"users": user_change(listed, wanted, within=(first, last)),
                                    "user_attendance": attendance_change(fetched, wanted, within=(first, last), rows=fetched.count())})

    completed, last_chunk = False, None
    for done, (low, high, count, final) in enumerate(plan):
        if should_stop(done, max_chunks, clock() - started_run, last_chunk, time_budget_minutes * 60):
            break
        if high <= watermark:
            raise RuntimeError(f"sweep watermark did not advance past {watermark}")
        began, stamp = clock(), now()
        rows = Take(prepared, watermark + 1, high)
        store.keyed.merge({"users": rows, "user_attendance": rows, LOG: log_note((sweep_at, low, high, count, final, stamp))})
        watermark, completed, last_chunk = high, final, clock() - began
        last_completed_at = stamp if final else last_completed_at
    if any(p.partly for p in store.keyed.current()[1]):  # files of which a stopped run took only a part
        store.keyed.compact({"users": ("uid", None), "user_attendance": ("uid", "showid"), LOG: (LOG_KEY, None)})
    return SweepResult(appended(), completed, None if completed else watermark, last_completed_at)
