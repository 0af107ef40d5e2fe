"""Data-quality checks and the gate that stops dependent writes.

* ``repeated_values``: values of a column occurring more than once (NULL never)
* ``null_profile``: NULL count of every column of a table, in one pass
* ``duplicate_rows``: full rows whose key repeats, with the key's row count
* ``cast_violations``: raw values a staging cast would reject
* ``evaluate_checks`` / ``enforce``: declared unique and not-null checks as one
  small result table, and an error when any fails

Each check is a single aggregation with map-side combining, so a hot value is
counted in pieces before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.casts import CAST_CHECKS


class QualityGateError(RuntimeError):
    """Raised when a declared check fails; ``failed`` lists the failing checks."""

    def __init__(self, failed: list[tuple]):
        super().__init__(f"quality checks failed: {failed}")
        self.failed = failed


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """``(table_name, column_name, value, occurrences)`` for each repeated non-NULL value."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def null_profile(df: DataFrame, table: str, required: set[str] | None = None) -> DataFrame:
    """One row per column: NULL rows, total rows and, for required columns, passed.

    All columns are counted in one aggregation over the table, then unpivoted.
    """
    required = required or set()
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.sum(F.col(c).isNull().cast("long")).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint").alias("null_rows"))
        for i, c in enumerate(cols)
    ])
    out = counts.select(F.col("_total").alias("total_rows"), F.inline(entries))
    passed = F.when(F.col("column_name").isin(*sorted(required)) if required else F.lit(False),
                    F.col("null_rows") == 0)
    return out.select(
        F.lit(table).alias("table_name"), "column_name", "null_rows", F.col("total_rows").cast("bigint"),
        passed.alias("passed"),
    )


def duplicate_rows(df: DataFrame, key: str, count_name: str = "cnt") -> DataFrame:
    """Every row whose non-NULL ``key`` occurs in more than one row, with that count."""
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )
    return df.join(counts, key, "inner").select(*df.columns, count_name)


def cast_violations(raw: DataFrame, table: str, casts: list[tuple[str, str]], row_key: str) -> DataFrame:
    """``(table_name, column_name, row_key, value)`` for each non-NULL value a cast rejects.

    Every checked column of a row is tested in one projection; failures are
    gathered into an array and exploded, so each table is scanned once.
    """
    fails = F.array(*[
        F.when(F.col(c).isNotNull() & ~CAST_CHECKS[t](F.col(c)),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c, t in casts
    ])
    return (
        raw.select(F.col(row_key).cast("string").alias("row_key"), F.filter(fails, lambda x: x.isNotNull()).alias("_f"))
        .where(F.size("_f") > 0)
        .select(F.lit(table).alias("table_name"), "row_key", F.explode("_f").alias("_v"))
        .select("table_name", "_v.column_name", "row_key", "_v.value")
    )


def key_check_counts(df: DataFrame, column: str) -> DataFrame:
    """One row: repeated non-NULL values and NULL rows of ``column``, from one aggregation.

    Values are first counted per value (map-side combined), then the per-value
    counts are summarised, so both checks of a column cost one scan.
    """
    per_value = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    return per_value.agg(
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_c"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count_if(F.col("_v").isNotNull() & (F.col("_c") > 1)).cast("bigint").alias("repeats"),
    )


def check_results(df: DataFrame, model: str, column: str, checks: list[str],
                  model_label: str = "table_name") -> DataFrame:
    """Rows ``(model, column_name, check_name, failures, passed)`` for the named checks."""
    counts = key_check_counts(df, column)
    entries = F.array(*[
        F.struct(F.lit(k).alias("check_name"),
                 (F.col("repeats") if k == "unique" else F.col("nulls")).alias("failures"))
        for k in checks
    ])
    return counts.select(F.inline(entries)).select(
        F.lit(model).alias(model_label), F.lit(column).alias("column_name"), "check_name", "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def evaluate_checks(tables: dict[str, DataFrame], checks: list[tuple[str, str, str]],
                    model_label: str = "table_name") -> DataFrame:
    """All ``(table, column, check)`` triples as one result table, one aggregation per column."""
    by_column: dict[tuple[str, str], list[str]] = {}
    for t, c, k in checks:
        by_column.setdefault((t, c), []).append(k)
    parts = [check_results(tables[t], t, c, ks, model_label) for (t, c), ks in by_column.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def enforce(results: DataFrame) -> list[tuple]:
    """Raise ``QualityGateError`` when any check failed; returns the collected rows.

    The result table has one row per declared check, so collecting it is
    bounded by the number of checks, not by the data.
    """
    rows = [tuple(r) for r in results.collect()]
    failed = [r for r in rows if r[-1] is False]
    if failed:
        raise QualityGateError(failed)
    return rows
