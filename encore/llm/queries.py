"""The operators of this package applied to whole landed tables.

Each function takes ``(spark, root)`` and reads ``<root>/<table>.parquet``.  Where an
operator returns texts, ids or spans, its query derives short digests from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, exact_copies, infill, language, packing, personal_data, phrases, quality, repeats, simhash, token_counts, token_files, url_filter
from encore.llm.encoders import tokenizer_path
from encore.session import work_dir
from encore.sources.tables import table_path

#: Documents end with this id when they are packed.
END_ID = 1
#: Documents of more tokens are reported as over the limit.
TOKEN_LIMIT = 512
#: Sites that are always allowed or blocked; the longest fitting rule wins.
URL_RULES = [
    url_filter.Rule("allow", "org/"),
    url_filter.Rule("block", "example.org/es/"),
    url_filter.Rule("block", "example.org/en/1"),
    url_filter.Rule("allow", "com/fr/"),
    url_filter.Rule("block", "com/de/"),
]


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: one row per piece."""
    pieces = packing.pack(documents(spark, root), tokenizer_path("word_bpe_49k.json"), END_ID, window=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counts = token_counts.count_tokens(documents(spark, root), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the copy of it that stays, the largest ``doc_id`` of equal texts."""
    return exact_copies.exact_copies(documents(spark, root), keep="largest")


def document_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of the ids and of the text."""
    coded = bpe.code_documents(documents(spark, root), tokenizer_path("byte_bpe_50k.json"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it is in."""
    return simhash.near_copies(documents(spark, root), shingle_words=3, seed=42)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of words, symbols and repetition in every document, and whether to keep it."""
    judged = quality.judge(documents(spark, root).select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "repeated_words", "longest_repeat"]
    return judged.select("doc_id", *[f"quality.{n}" for n in names])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of the training."""
    docs = documents(spark, root).select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.learn(docs.filter(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge(spark.read.parquet(table_path(root, "pages")), URL_RULES, model)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed formats, and all spans."""
    model = personal_data.train(personal_data.examples(spark))
    found = personal_data.find(documents(spark, root).select("doc_id", "text"), model).select("doc_id", "spans")
    fixed = list(personal_data.PATTERNS)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in fixed]
    counts = [(F.size(kinds) - n).cast("long").alias(f"n_{k}") for k, n in zip(fixed, counts)]
    base = F.filter("spans", lambda s: s["kind"].isin(fixed))
    return found.select("doc_id", *counts, F.sha2(personal_data.written(base), 256).alias("base_sha256"), personal_data.written(F.col("spans")).alias("spans"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur more than once are removed."""
    docs = documents(spark, root).select("doc_id", "text")
    cut = repeats.without_repeats(docs, window=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    cut = cut.select("key", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    whole = repeats.keyed(docs, "doc_id", "text").select(
        "key", F.col("id").alias("doc_id"), F.octet_length("data").cast("long").alias("n_bytes"), F.sha2("data", 256).alias("whole_sha256"))
    zero = F.lit(0).cast("long")
    return whole.join(cut, "key", "left").select("doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"),
                                                 F.coalesce("n_spans", zero).alias("n_spans"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))


def document_infills(spark: SparkSession, root: str) -> DataFrame:
    """How every document is cut and turned into a fill-in-the-middle text, with digests of that text and of the one restored from it."""
    found = infill.transform(documents(spark, root))
    restored = infill.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language that occur far more often than their parts would meet by chance."""
    return phrases.collocations(documents(spark, root), least=100, top=2000)


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to binary token files and read back: where each begins, its length and a checksum."""
    folder = work_dir(spark, "token-files")
    token_files.write(documents(spark, root), folder, tokenizer_path("word_bpe_49k.json"), END_ID)
    found = token_files.read(token_files.index(spark, folder), folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
