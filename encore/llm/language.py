"""Language identification with n-gram filters that answer for all languages at once.

A Bloom filter keeps one bit per language in every cell.  Looking an n-gram up means to
``and`` its cells: the result is a bit mask of all languages that contain it.  A text's
n-grams are counted per language bit, each count is corrected for the share that a full
filter would let through by chance, and the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NGRAM_SIZES = (2, 3, 4)
#: Cells of the filter (a power of two) and lookups per n-gram.
CELLS = 1 << 21
LOOKUPS = 2
#: Characters whose n-grams are looked up in one go.
BLOCK_CHARS = 1_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the lower-case letter n-grams, block by block; all else counts as one space."""
    text = f" {text.lower()} "
    reach = max(NGRAM_SIZES) - 1
    for at in range(0, len(text) - 1, BLOCK_CHARS):
        points = np.frombuffer(text[at : at + BLOCK_CHARS + reach].encode("utf-32-le", "replace"), np.uint32)
        seen = letters()[points]
        if not seen.any():
            continue
        seen[1:] |= seen[:-1].copy()  # a letter, or the first place after one
        seen[0] = True
        points = np.where(letters()[points], points, 32)[seen].astype(np.uint64)
        found = []
        for n in NGRAM_SIZES:
            h = np.full(max(0, len(points) - n + 1), n, np.uint64)
            for i in range(n):
                h = (h ^ points[i : len(points) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
                h ^= h >> np.uint64(29)
            found.append(h)
        yield np.concatenate(found)


def cells(hashes: np.ndarray) -> list[np.ndarray]:
    bits = CELLS.bit_length() - 1
    return [(hashes >> np.uint64(bits * i) & np.uint64(CELLS - 1)).astype(np.int64) for i in range(LOOKUPS)]


@dataclass
class LanguageFilter:
    languages: list[str]
    masks: np.ndarray  #: rows of cells with a bit per language; each row holds as many languages as its words have bits
    by_chance: np.ndarray  #: per language, the share of unknown n-grams that the filter lets through

    def predict(self, text: str) -> tuple[str, float]:
        """The language and its share of the evidence; ``und`` without letters."""
        hits, total = np.zeros(len(self.languages)), 0
        bits = np.iinfo(self.masks.dtype).bits
        for grams in ngrams(text):
            first, *others = cells(grams)
            total += len(grams)
            for row, masks in enumerate(self.masks):
                mask = masks[first]
                for other in others:
                    mask &= masks[other]
                part = slice(row * bits, (row + 1) * bits)
                hits[part] += [np.count_nonzero(mask & mask.dtype.type(1 << i)) for i in range(len(hits[part]))]
        if not total or not self.languages:
            return UNKNOWN, 0.0
        share = np.maximum((hits / total - self.by_chance) / (1 - self.by_chance), 1e-9)
        best = int(np.argmax(share))
        return self.languages[best], float(share[best] / share.sum())


def drawn(known: DataFrame, per_language: int, seed: int) -> DataFrame:
    """Distinct texts of each ``lang``: those with the ``per_language`` smallest hashes, or all if there are fewer."""
    hashed = known.withColumn("hash", F.xxhash64("text", F.lit(seed)))

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            codes, hashes = langs.indices.to_numpy(), batch.column(1).to_numpy()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                least[lang] = np.union1d(least.get(lang, hashes[:0]), hashes[codes == code])[:per_language]
        for lang, hashes in least.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(hashes), pa.string()), pa.array(hashes)], names=["lang", "hash"])

    least = hashed.select("lang", "hash").mapInArrow(smallest, "lang string, hash bigint").distinct()
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    last = least.withColumn("place", place).filter(F.col("place") <= per_language).groupBy("lang").agg(F.max("hash").alias("last"))
    return hashed.join(F.broadcast(last), "lang").filter("hash <= last").select("lang", "text").distinct()


def learn(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 2_000,
          seed: int = 7, typical: float = 1.0) -> LanguageFilter:
    """A filter from labelled texts: up to ``per_language`` whole, distinct texts of each language, drawn by hash.

    An n-gram belongs to a language if it is at least ``typical`` times as frequent there as
    on average over the languages.  Rows without a text or a language are not used.
    """
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    languages = sorted(r.lang for r in known.select("lang").distinct().collect())
    masks = np.zeros((-(-len(languages) // 64), CELLS), np.uint64)
    if not languages:
        return LanguageFilter([], masks, np.zeros(0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                by_lang.setdefault(lang, []).extend(ngrams(text.as_py()))
            for lang, found in by_lang.items():
                if found:
                    grams, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])

    counts = drawn(known, per_language, seed).mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    code = np.searchsorted(languages, np.array(found["lang"].to_pylist(), dtype=object).astype(str)) if len(found) else np.zeros(0, int)
    gram, n = found["gram"].to_numpy().view(np.uint64), found["n"].to_numpy().astype(float)
    share = n / np.maximum(np.bincount(code, n, minlength=len(languages)), 1)[code]
    _, inverse = np.unique(gram, return_inverse=True)
    mean = np.bincount(inverse, share)[inverse] / len(languages) if len(found) else share
    member = share >= typical * mean
    for cell in cells(gram[member]):
        np.bitwise_or.at(masks, (code[member] // 64, cell), np.uint64(1) << (code[member] % 64).astype(np.uint64))
    filled = np.array([np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(len(languages))]) / CELLS
    smallest = next((t for t in (np.uint8, np.uint16, np.uint32) if len(languages) <= np.iinfo(t).bits), np.uint64)
    return LanguageFilter(languages, masks.astype(smallest), filled**LOOKUPS)


def language(model: LanguageFilter, docs: DataFrame, text: Column) -> Column:
    """A struct of the predicted ``lang`` and its ``score`` (0 to 1); null counts as empty, which is ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of cells

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predict(F.coalesce(text, F.lit("")))


def identify(docs: DataFrame, model: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every row.

    Texts that are null or have no letter are ``und`` with score 0.  Repeated rows get equal
    answers, an empty table gives no rows, and other columns of ``docs`` are not read.
    """
    found = docs.select(F.col(id_col), language(model, docs, F.col(text_col)).alias("found"))
    return found.select(F.col(id_col), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
