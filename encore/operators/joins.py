"""Join helpers with an explicit size check before broadcasting.

Only sides that the calendar bounds, one row per date, are broadcast, and only after they
have been materialised and counted.  Every other join is left to Spark, which broadcasts by
size in bytes and splits skewed keys at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import checkpoint_dir

# Ten thousand years have fewer dates than this.
DEFAULT_BROADCAST_ROWS = 4_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by a reliable checkpoint in the session's shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Materialise ``df`` and report whether it is small enough to broadcast."""
    m = materialize(df)
    return m, m.count() <= max_rows


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    small_ok: bool | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only when ``small_ok``."""
    side = F.broadcast(small) if small_ok else small
    return big.join(side, on, how)
