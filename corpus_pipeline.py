"""From landed documents to packed training sequences, in five stages.

Texts of poor quality go, one document of each group of exact and of near copies stays,
personal data is replaced by its kind, and what is left is packed into sequences.  Each
stage reads what the one before it wrote; all but the last return the columns of the
documents they were given.  A stage takes null ids and texts, repeated rows, empty tables
and columns of any further names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import exact_copies, packing, personal_data, quality, queries, simhash
from encore.llm.encoders import tokenizer_path
from encore.session import work_dir


def unused(docs: DataFrame, name: str) -> str:
    """``name``, longer by underscores if ``docs`` has such a column."""
    while name.lower() in [c.lower() for c in docs.columns]:
        name += "_"
    return name


def matching(docs: DataFrame, chosen: DataFrame, on: list[tuple[Column, str]]) -> DataFrame:
    """Rows of ``docs`` that have a partner in ``chosen``; nulls are partners of nulls."""
    condition = F.lit(True)
    for mine, theirs in on:
        condition &= mine.eqNullSafe(chosen[theirs])
    return docs.join(chosen, condition, "left_semi")


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; those without text go."""
    verdict = unused(docs, "quality")
    return quality.judge(docs, into=verdict).filter(F.col(verdict).kept).drop(verdict)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the largest id of each text, once if its row is repeated."""
    found = exact_copies.exact_copies(docs, keep="largest").filter("kept")
    chosen = found.select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    digest = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    return matching(docs, chosen, [(docs["doc_id"], "kept_id"), (digest, "kept_text")]).dropDuplicates(["doc_id", "text"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    found = simhash.near_copies(docs, shingle_words=3, seed=42)
    chosen = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return matching(docs, chosen, [(docs["doc_id"], "kept_id")])


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind and ``n_chars`` counted anew."""
    spans = unused(docs, "spans")
    model = personal_data.train(personal_data.examples(spark))
    found = personal_data.find(docs, model, into=spans)
    found = found.withColumn("text", personal_data.redacted(F.col("text"), F.col(spans))).drop(spans)
    return found.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else found


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, piece by piece, with their places in sequences of at most 2048."""
    return packing.pack(docs, tokenizer_path("word_bpe_49k.json"), queries.END_ID, window=2048)


STAGES = [
    ("quality_rules", good_texts),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; each result is written to the shared folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
