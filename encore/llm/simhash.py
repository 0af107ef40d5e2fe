"""Near copies by SimHash fingerprints that differ in a few bits.

Distinct fingerprints enter an inverted index by the bytes at fixed positions.  Two
fingerprints that differ in at most two bits agree in at least six of their eight bytes,
so of four two-byte blocks at least two agree: each posting is keyed by two blocks.  Within
a posting the shared positional bytes of each pair are tallied, and pairs that reach the
guaranteed minimum are verified bit by bit.

A crowded posting, as large groups of near copies make, is not expanded into pairs.  Its
fingerprints meet at the values one bit away instead: two of them are at most two bits
apart exactly if they share such a value, and one link to the smallest of those who share
it connects them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.components import components, saved

#: Postings of more fingerprints are crowded.
CROWDED = 24
#: Hashes whose bits are counted in one go.
COUNTED = 100_000


def fingerprint(text: str, shingle_words: int, seed: int) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles; 0 without words."""
    import xxhash

    words = text.encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    hash_ = xxhash.xxh64_intdigest
    n = len(words) - last
    hashes = np.fromiter((hash_(line[a:b], seed) for a, b in zip(starts.tolist(), ends[last:].tolist())), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, COUNTED):
        ones += np.unpackbits(hashes[at : at + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int, seed: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``fp`` (the 64 bits as a signed number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return source.mapInArrow(run, "id bigint, fp bigint")


def byte_at(fp: Column, position: int) -> Column:
    return F.shiftrightunsigned(fp, 8 * position).bitwiseAND(F.lit(255))


def links(fps: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints ``fp`` at most two bits apart."""
    blocks = [0xFFFF << 16 * i for i in range(4)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("kind"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)])
    postings = fps.select("fp", F.explode(keys).alias("key")).select("fp", "key.kind", "key.bytes")
    sizes = postings.groupBy("kind", "bytes").agg(F.count("*").alias("n")).filter("n > 1")
    shared = saved(postings.join(sizes, ["kind", "bytes"]))

    few = shared.filter(F.col("n") <= CROWDED)
    pairs = few.select("kind", "bytes", F.col("fp").alias("a")).join(few.select("kind", "bytes", F.col("fp").alias("b")), ["kind", "bytes"]).filter("a < b")
    same_bytes = sum((byte_at(F.col("a"), i) == byte_at(F.col("b"), i)).cast("int") for i in range(8))
    near = pairs.filter(same_bytes >= 6).filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2).select("a", "b")

    # In a posting only the bits outside its key can differ.
    flips = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64) if not m >> b & 1]) for m in masks])
    around = shared.filter(F.col("n") > CROWDED).select("kind", "fp", F.explode(F.element_at(flips, F.col("kind") + 1)).alias("flip"))
    around = around.select("kind", "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    centres = around.groupBy("kind", "middle").agg(F.min("fp").alias("a"), F.count("*").alias("n")).filter("n > 1").drop("n")
    stars = around.join(centres, ["kind", "middle"]).filter("a != fp").select("a", F.col("fp").alias("b"))
    return near.union(stars).distinct()


def near_copies(docs: DataFrame, shingle_words: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Rows whose fingerprints differ in at most two bits are linked; ``component_id`` is the
    smallest id reachable over links.  Null texts count as empty; texts without words have
    fingerprint 0 and are linked like any other.  Repeated rows are reported each, an empty
    table gives no rows, and other columns of ``docs`` are not read.
    """
    rows = saved(fingerprints(docs, shingle_words, seed, id_col, text_col))
    distinct = saved(rows.groupBy("fp").agg(F.min("id").alias("first_id")))
    member = distinct.join(components(links(distinct.select("fp"))).withColumnRenamed("node", "fp"), "fp", "left")
    member = member.withColumn("component", F.coalesce("component", "fp"))
    least = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = rows.join(member.join(least, "component").select("fp", "component_id"), "fp")
    return found.select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
