"""Streaming merges of landed batches with Structured Streaming.

Landed files are read as a file stream under an explicit schema.  Each
micro-batch is merged into a keyed table (``encore.plans.keyed``): only the
files that its users fall into are read, merged and written, files split as the
target grows, and readers see a batch as a whole or not at all.

Progress is kept in the stream's checkpoint location, so a restart
reprocesses nothing; and because a merge keeps the newer of target and
batch rows, replaying a batch after a failure changes nothing either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from encore.operators import attendance
from encore.plans.keyed import FILE_ROWS, Change, KeyedTables
from encore.plans.loads import attendance_change, user_change

TABLE = "merged"


def merge_batch(batch: DataFrame, target: str, change: Callable[[DataFrame], Change], file_rows: int = FILE_ROWS) -> None:
    """Merge one micro-batch into the table in ``target`` by writing only the files it touches anew."""
    if not batch.isEmpty():
        KeyedTables(batch.sparkSession, target, file_rows).merge({TABLE: change(batch)})


def read_target(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The merged table in ``target``; before the first batch, no rows of ``schema``."""
    tables = KeyedTables(spark, target)
    return tables.read(TABLE) if tables.exists(TABLE) else spark.createDataFrame([], schema)


def _run(spark: SparkSession, source_path: str, schema: StructType, target: str, checkpoint: str,
         change: Callable[[DataFrame], Change], file_rows: int, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = attendance.with_numeric_uid(reader.parquet(source_path))

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, target, change, file_rows)

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_target(spark, target, stream.schema)


def users_stream_upsert(spark: SparkSession, source_path: str, schema: StructType, target: str, checkpoint: str,
                        file_rows: int = FILE_ROWS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert streamed user listings into ``target`` by numeric uid, newest listing winning."""
    return _run(spark, source_path, schema, target, checkpoint, user_change, file_rows, max_files_per_trigger)


def attendance_stream_merge(spark: SparkSession, source_path: str, schema: StructType, target: str, checkpoint: str,
                            file_rows: int = FILE_ROWS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replace each streamed user's attendance rows by that user's newest fetch in the batch."""
    return _run(spark, source_path, schema, target, checkpoint, attendance_change, file_rows, max_files_per_trigger)
