"""Era tables: labelled, inclusive date ranges with an optional open end.

Two sources exist: the inline table of ``concert.INLINE_ERAS`` and a CSV seed in
which era 2.0 starts a day later.  The seed is read with ``era`` forced to text
(so ``1.0`` is not a number) and an empty end date as NULL.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore import concert

ERA_SCHEMA = T.StructType([
    T.StructField("era", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])


def inline_eras(spark: SparkSession) -> DataFrame:
    """The three-row inline era table, de-duplicated like a SQL UNION."""
    return spark.createDataFrame(concert.INLINE_ERAS, ERA_SCHEMA).distinct()


def read_era_seed(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read an era seed CSV (header ``era,start_date,end_date``).

    ``path`` should be on shared storage.  Without it the seed bundled with the
    package is used; it is three lines, parsed by the same CSV reader.
    """
    reader = spark.read.schema(ERA_SCHEMA).option("header", True).option("nullValue", "")
    if path is not None:
        return reader.csv(path)
    text = resources.files("encore.sources").joinpath("eras_seed.csv").read_text()
    lines = [line for line in text.splitlines() if line.strip()]
    return reader.csv(spark.sparkContext.parallelize(lines, 1))
