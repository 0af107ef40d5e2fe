"""Catalogue snapshots from request to table.

A run requests one full snapshot of each resource.  Requests go out in rounds: the first
asks for all resources, each later one for those whose last answer allows another try.  A
round's answers are landed, failed ones included, before anything is read from them.  Only when
every resource has arrived whole do the new snapshots replace their tables, all at once.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.plans import sinks
from encore.plans.loads import Store
from encore.sources.fetch import backoff_seconds
from encore.sources.responses import data_list
from encore.sources.tables import schema_of

#: Sends requests (``resource``, ``attempt``) and returns their answers, with ``response_id``, ``status_code`` and ``body``.
Send = Callable[[DataFrame], DataFrame]


def asking(fetch: Callable[[str, dict], tuple[int, str]], params: dict | None = None, limit: int | None = None) -> Send:
    """Requests through ``fetch(resource, params)``, each from a Spark task.

    A development ``limit`` is sent to the server, so it applies before anything is landed.
    """
    shared = {**(params or {}), **({"limit": int(limit)} if limit else {})}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for resource, attempt in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    status, body = fetch(resource, shared)
                except Exception as error:
                    status, body = 599, f"fetch error: {type(error).__name__}: {error}"
                yield pa.RecordBatch.from_pylist([{"resource": resource, "attempt": attempt, "response_id": time.time_ns(), "status_code": status, "body": body}],
                                                 pa.schema([("resource", pa.string()), ("attempt", pa.int32()), ("response_id", pa.int64()), ("status_code", pa.int32()), ("body", pa.string())]))

    return lambda requests: requests.repartition("resource").mapInArrow(run, "resource string, attempt int, response_id bigint, status_code int, body string")


def replaying(responses: DataFrame) -> Send:
    """Answers from landed ``responses``, in the order in which they came, to repeat a run without the server."""
    order = Window.partitionBy("resource").orderBy("requested_at", "response_id")
    numbered = responses.withColumn("attempt", F.row_number().over(order)).select("resource", "attempt", "response_id", "status_code", "body")
    return lambda requests: requests.join(numbered, ["resource", "attempt"])


def request(store: Store, resources: list[str], send: Send, folder: str, max_attempts: int = 10,
            sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Request each resource until its answer is final, landing every answer once below ``folder``; returns what landed.

    Status 429 and 5xx allow another try, up to ``max_attempts`` in all; a request without an
    answer ends its resource.
    """
    again = list(resources)
    for attempt in range(1, max_attempts + 1):
        requests = store.spark.createDataFrame([(r, attempt) for r in again], "resource string, attempt int")
        send(requests).write.parquet(f"{folder}/round={attempt}")
        status = F.col("status_code")
        answers = store.spark.read.parquet(f"{folder}/round={attempt}")
        again = [r.resource for r in answers.where((status == 429) | status.between(500, 599)).select("resource").distinct().collect()]
        if not again or attempt == max_attempts:
            break
        sleep(backoff_seconds(attempt))
    return store.spark.read.parquet(folder)


@dataclass(frozen=True)
class Arrival:
    """How a run ended for one resource; ``row_count`` is that of its table after the run."""

    table_name: str
    attempts: int
    response_id: int | None
    arrived: bool
    row_count: int


def snapshot_request_load(store: Store, resources: list[str], send: Send, folder: str, **options) -> list[Arrival]:
    """One run: request every resource, and replace their tables if all have arrived.

    A resource has arrived if its last answer has status 200 and is one complete JSON object
    with a ``data`` list.  Records become rows of text columns, repeated ones included.
    ``folder`` is new and keeps the answers; ``options`` are those of ``request``.
    """
    landed = request(store, resources, send, folder, **options)
    whole = (F.col("status_code") == 200) & data_list(F.col("body"), ["id"]).isNotNull()
    ended = landed.groupBy("resource").agg(F.count(F.lit(1)).alias("attempts"), F.max_by(F.struct("response_id", whole.alias("arrived")), "attempt").alias("last"))
    last = {r.resource: r for r in ended.collect()}  # one row per resource
    arrived = {t: t in last and bool(last[t]["last"]["arrived"]) for t in resources}
    if all(arrived.values()):
        tables = {}
        for t in resources:
            answer = landed.where((F.col("resource") == t) & (F.col("attempt") == last[t]["attempts"]))
            records = answer.select(F.explode(data_list(F.col("body"), schema_of(t).fieldNames())).alias("r")).select("r.*")
            tables[store.name(t)] = records, store.folder(t)
        sinks.replace_tables(tables)
    return [Arrival(t, last[t]["attempts"] if t in last else 0, last[t]["last"]["response_id"] if t in last else None, arrived[t],
                    store.read(t).count() if store.exists(t) else 0) for t in resources]
