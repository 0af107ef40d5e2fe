"""Token counts of whole texts.

The encoder runs inside an Arrow function and only lengths leave it, never the ids.
Arrow batches hold texts of about equal bytes (Spark closes a batch by its size), and long
texts are cut at places that no token crosses, so a task's memory does not depend on how
long a single text is.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.encoders import encoder


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of ``text`` under the tokenizer file ``tokenizer``; null counts as empty (0)."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        ids = encoder(tokenizer).ids
        return pa.array([len(ids(t.as_py())) // 4 for t in texts], pa.int64())

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    Null texts count as empty, repeated rows are counted each, an empty table gives no rows,
    and other columns of ``docs``, whatever their names, are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"),
                       token_count(text, tokenizer).alias("n_tokens"))
