"""Scans of the landed tables.

Catalogue snapshots are read under an explicit all-text schema (no inference),
so ids, dates, flags and numbers keep their exact landed text.  Landed user and
attendance tables carry typed landing metadata (``loaded_at``) and are read
with their declared schema as well.  Each scan is a plain Parquet read, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore import concert


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


LANDED_SCHEMAS: dict[str, T.StructType] = {
    "users": T.StructType([
        T.StructField("uid", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("date_joined", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "user_attendance": T.StructType(
        [T.StructField(c, T.StringType()) for c in concert.ATTENDANCE_FIELDS]
        + [T.StructField("loaded_at", T.TimestampType())]
    ),
    "attendance_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("uid", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "load_responses": T.StructType([
        T.StructField("fetch_id", T.LongType()),
        T.StructField("uid", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "snapshot_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("resource", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "sweep_log": T.StructType([
        T.StructField("sweep_started_at", T.TimestampType()),
        T.StructField("chunk_start_uid", T.LongType()),
        T.StructField("chunk_end_uid", T.LongType()),
        T.StructField("user_count", T.LongType()),
        T.StructField("sweep_completed", T.BooleanType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]),
}


def schema_of(table: str) -> T.StructType:
    if table in concert.RAW_COLUMNS:
        return text_schema(concert.RAW_COLUMNS[table])
    return LANDED_SCHEMAS[table]


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one landed table under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(table)).parquet(table_path(root, table))


def check_readable(spark: SparkSession, root: str, table: str) -> None:
    """Fail unless the landed table exists and has every declared column.

    Reads only file footers, so it is cheap at any size; loads call it for all
    tables before replacing any of them.
    """
    found = spark.read.parquet(table_path(root, table)).schema
    names = set(found.fieldNames())
    missing = [f.name for f in schema_of(table).fields if f.name not in names]
    if missing:
        raise ValueError(f"snapshot {table} lacks columns {missing}")
