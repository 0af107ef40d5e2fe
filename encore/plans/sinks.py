"""Sinks: replace, append, publish and export.

Tables live in a catalog database whose tables point at Parquet folders.  A
replace writes the new snapshot into a fresh folder and then re-points the
table at it (``ALTER TABLE ... SET LOCATION``), so readers see the old or the
new snapshot, never a half-written one, and a failed write leaves the table
as it was.  The previous snapshot folder is left in place for readers that
are still scanning it.

Appends add files to a folder and never touch existing ones.  Exports turn
each row into one JSON object and write Parquet files of a target size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import work_dir

EXPORT_FILE_BYTES = 100_000_000
#: Exports are dealt out in pieces of one row for so many bytes of a file, which makes some twenty pieces for each.
PIECE_ROW_BYTES = 1000
#: So many pieces tell how large the rows get as JSON.
MEASURED_PIECES = 32


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")


def replace_table(df: DataFrame, table: str, location: str) -> str:
    """Atomically replace catalog table ``table`` with the rows of ``df``; returns the folder."""
    folder = write_snapshot(df, location)
    point_table(df.sparkSession, table, folder)
    return folder


def write_snapshot(df: DataFrame, location: str) -> str:
    """Write ``df`` to a new folder ``<location>/<uuid>``, which no table reads yet."""
    folder = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(folder)
    return folder


def point_table(spark: SparkSession, table: str, folder: str) -> None:
    """Let ``table`` read the snapshot in ``folder``, creating it if needed.

    A table whose columns differ from the snapshot's is defined anew; its files stay.
    """
    fields = [(f.name, f.dataType) for f in spark.read.parquet(folder).schema]
    if spark.catalog.tableExists(table) and [(f.name, f.dataType) for f in spark.table(table).schema] != fields:
        spark.sql(f"DROP TABLE {_quote(table)}")
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {_quote(table)} USING parquet LOCATION '{folder}'")


def replace_tables(tables: dict[str, tuple[DataFrame, str]]) -> None:
    """Replace several tables, given as (rows, location) by name, together.

    All snapshots are written before the first table is re-pointed, so a failed write
    leaves every table as it was.
    """
    written = {name: (df.sparkSession, write_snapshot(df, location)) for name, (df, location) in tables.items()}
    for name, (spark, folder) in written.items():
        point_table(spark, name, folder)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet folder ``path``; existing files are untouched."""
    df.write.mode("append").parquet(path)


def append_batches(df: DataFrame, path: str, order: str) -> None:
    """Append the rows of ``df`` to ``path``, one batch for each value of ``order``, in a single write.

    Then each batch gets a record, in ascending order, and from that moment on it is read.  So a write
    that fails leaves no rows behind that a repeated one would add again.
    """
    load, batch = uuid.uuid4().hex, F.coalesce(F.col(order).cast("string"), F.lit("")).alias("batch")
    df.select("*", F.lit(load).alias("load"), batch).repartition("batch").write.mode("append").partitionBy("load").parquet(f"{path}/rows")
    done = df.groupBy(order).agg(F.count(F.lit(1)).alias("row_count")).orderBy(order).select(F.lit(load).alias("load"), batch, "row_count")
    append_rows(done.coalesce(1), f"{path}/batches")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all batches at ``path`` that have their record."""
    done = spark.read.parquet(f"{path}/batches").select("load", "batch")
    return spark.read.parquet(f"{path}/rows").join(done, ["load", "batch"], "left_semi").drop("load", "batch")


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Publish ``query`` as the catalog view ``name``, which other sessions and later ones read too."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")


def row_to_json(df: DataFrame, column: str = "json_data") -> DataFrame:
    """Each row as one JSON object string; NULL fields are kept as JSON null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(column))


def export_json_parquet(df: DataFrame, path: str, target_bytes: int = EXPORT_FILE_BYTES) -> DataFrame:
    """Write ``df`` as one ``json_data`` column into Parquet files of about ``target_bytes`` each; the last one may be smaller.

    As JSON text, rows take up many times the space that they take as columns.  So they are
    kept as columns in small pieces first.  A few pieces are written as JSON to learn how much
    they grow; then each task reads as many pieces as fill one file and writes it, so the text
    is written once and never shuffled.  A re-run overwrites the export folder.  Returns the
    exported rows read back.
    """
    spark, folder = df.sparkSession, work_dir(df.sparkSession, "export")
    df.write.option("maxRecordsPerFile", max(1, target_bytes // PIECE_ROW_BYTES)).parquet(f"{folder}/rows")
    pieces = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    sizes = pieces.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    chosen = sizes.orderBy(F.xxhash64("path")).limit(MEASURED_PIECES).collect()
    growth = 1.0
    if chosen:
        row_to_json(spark.read.schema(df.schema).parquet(*[r["path"] for r in chosen])).write.parquet(f"{folder}/measured")
        written = spark.read.parquet(f"{folder}/measured").select("_metadata.file_path", "_metadata.file_size").distinct()
        growth = written.agg(F.sum("file_size")).first()[0] / sum(r["size"] for r in chosen)
    reader = spark.newSession()  # its settings say how much a task reads; those of the caller stay as they are
    for name, value in (("maxPartitionBytes", max(1, int(target_bytes / growth))), ("openCostInBytes", 0), ("minPartitionNum", 1)):
        reader.conf.set(f"spark.sql.files.{name}", str(value))
    row_to_json(reader.read.schema(df.schema).parquet(f"{folder}/rows")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Copy each table into ``database`` replacing any table of the same name.

    Returns ``(table_name, row_count)`` counted from the published copies.
    """
    ensure_database(spark, database, location)
    replace_tables({f"{database}.{name}": (df, f"{location.rstrip('/')}/{name}") for name, df in tables.items()})
    parts = [spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
