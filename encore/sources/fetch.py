"""Fan-out fetch: one request per parent key, run as Spark tasks.

Keys stay in a DataFrame.  ``fetch_once`` deals them to as many tasks as requests may be
in flight and calls a picklable ``fetch(key) -> (status_code, body)`` for each.  Status
429 and 5xx are retried with exponential backoff; any other status, 200
included, ends the request.  Every attempt becomes one landed row, so retries
are auditable and a failed request is never mistaken for an empty history.

Answers are parsed from where they landed (``encore.sources.responses``), never from the
requests, so no later action sends those again.  Credentials belong in the fetch
function's environment, never in request columns that would be persisted.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESPONSE_SCHEMA = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])


#: A task lands its answers after so many keys.
LAND_ANSWERS = 20


def is_retryable(status: int) -> bool:
    return status == 429 or 500 <= status <= 599


def backoff_seconds(attempt: int, factor: float = 2.0, base: float = 1.0, cap: float = 60.0) -> float:
    """Delay before retry number ``attempt`` (1 for the first retry)."""
    return min(cap, base * factor ** (attempt - 1))


def attempts_for(key: str, fetch: Callable[[str], tuple[int, str]], max_attempts: int = 10,
                 factor: float = 2.0, base_delay: float = 1.0,
                 sleep: Callable[[float], None] = time.sleep,
                 now: Callable[[], dt.datetime] | None = None) -> list[tuple]:
    """Every attempt of one request as ``(uid, requested_at, attempt, status_code, body)``."""
    clock = now or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    rows = []
    for attempt in range(1, max_attempts + 1):
        at = clock()
        try:
            status, body = fetch(key)
        except Exception as exc:
            status, body = 599, f"fetch error: {type(exc).__name__}: {exc}"
        rows.append((key, at, attempt, int(status), body))
        if not is_retryable(int(status)) or attempt == max_attempts:
            break
        sleep(backoff_seconds(attempt, factor, base_delay))
    return rows


def attempts_schema(key: str) -> T.StructType:
    """The columns of an attempt, with the requested key in ``key``."""
    return T.StructType([T.StructField(key, T.StringType())] + RESPONSE_SCHEMA.fields[1:])


def fetch_once(keys: DataFrame, fetch: Callable[[str], tuple[int, str]], folder: str, key: str = "uid", concurrency: int = 5,
               max_attempts: int = 10, factor: float = 2.0, base_delay: float = 1.0) -> DataFrame:
    """Fetch every key with ``concurrency`` tasks and land all attempts in ``folder``, which is the record of one load.

    A task lands its answers as they come, and asks for no key that has landed.  So one that
    runs again after a failure goes on where it stopped, and so does a load that is started
    again with the same folder; what is lost are at most the last ``LAND_ANSWERS`` keys of each
    task.  ``folder`` is one that pyarrow can open from every executor.

    Returns the landed attempts with a ``response_id`` that depends on key, time and attempt.
    """
    spark, schema = keys.sparkSession, attempts_schema(key)
    columns = pa.schema([(key, pa.string()), ("requested_at", pa.timestamp("us", "UTC")), ("attempt", pa.int32()), ("status_code", pa.int32()), ("body", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        mine = f"task-{TaskContext.get().partitionId():06}-"
        # Equal keys always go to the same task, so only its own files have what it landed before.
        earlier = [f.path for f in store.get_file_info(fs.FileSelector(base)) if f.base_name.startswith(mine)]
        landed = {k for path in earlier for k in pq.read_table(path, columns=[key], filesystem=store)[key].to_pylist()}
        answers: list[tuple] = []

        def land() -> None:
            if answers:
                name = f"{mine}{uuid.uuid4().hex}.parquet"
                pq.write_table(pa.Table.from_pylist([dict(zip(columns.names, a)) for a in answers], columns), f"{base}/_{name}", filesystem=store)
                store.move(f"{base}/_{name}", f"{base}/{name}")  # readers skip names with an underscore, so they see whole files
                answers.clear()

        waiting = 0
        for batch in batches:
            for k in batch.column(0).to_pylist():
                if k not in landed:
                    answers += attempts_for(k, fetch, max_attempts, factor, base_delay)
                    waiting += 1
                    if waiting % LAND_ANSWERS == 0:
                        land()
        land()
        yield pa.RecordBatch.from_arrays([pa.array([waiting])], names=["fetched"])

    wanted = keys.select(F.col(key).cast("string").alias(key)).dropna().distinct()
    try:
        wanted = wanted.join(spark.read.schema(schema).parquet(folder), key, "left_anti")
    except AnalysisException as error:  # nothing has landed yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    wanted.repartition(concurrency, key).mapInArrow(run, "fetched bigint").write.format("noop").mode("overwrite").save()
    return spark.read.schema(schema).parquet(folder).select(F.xxhash64(key, "requested_at", "attempt").alias("response_id"), *schema.fieldNames())


def read_landed_payloads(spark, path: str) -> DataFrame:
    """Landed payload files, one row per file: ``(path, body)`` read as whole text."""
    return spark.read.text(path, wholetext=True).select(F.input_file_name().alias("path"),
                                                        F.col("value").alias("body"))
