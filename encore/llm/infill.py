"""Fill-in-the-middle training texts.

A text is cut at two token boundaries and its parts are written in another order, so that a
model learns to fill a gap.  A long text has as many boundaries as characters, and all that
is asked of them is where the k-th one lies.  So a text's boundaries are kept as a
compressed set: blocks of 65,536 offsets, each a sorted array, a bitmap or runs, whichever
is smallest, beside the number of boundaries up to each block.  A search over those numbers
finds the block and a selection within it finds the offset.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Offsets per container.
BLOCK = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


@dataclass(slots=True)
class Array:
    """Sorted offsets, two bytes each."""

    offsets: np.ndarray

    def select(self, k: int) -> int:
        return int(self.offsets[k])


@dataclass(slots=True)
class Runs:
    """Runs of neighbouring offsets: where each begins and how many offsets stand before it."""

    starts: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


@lru_cache(maxsize=1)
def bits_per_byte() -> np.ndarray:
    return np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)


@dataclass(slots=True)
class Bitmap:
    """One bit per offset."""

    bits: np.ndarray

    def select(self, k: int) -> int:
        upto = np.cumsum(bits_per_byte()[self.bits])
        byte = int(np.searchsorted(upto, k, "right"))
        rest = k - (int(upto[byte - 1]) if byte else 0)
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1]))[rest])


def container(present: np.ndarray) -> Array | Runs | Bitmap:
    """The smallest container for the offsets at which ``present`` is true."""
    edges = np.diff(present.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    count = int((ends - starts).sum())
    if 4 * len(starts) <= min(2 * count, BLOCK // 8):
        return Runs(starts.astype(np.uint16), np.concatenate([[0], np.cumsum(ends - starts)[:-1]]).astype(np.int32))
    if 2 * count <= BLOCK // 8:
        return Array(np.flatnonzero(present).astype(np.uint16))
    return Bitmap(np.packbits(present))


@dataclass(slots=True)
class Boundaries:
    """The offsets, in code points, at which a text's tokens begin, and its end."""

    containers: list[Array | Runs | Bitmap]
    upto: np.ndarray  #: boundaries in all containers up to each one

    @classmethod
    def of(cls, text: str) -> Boundaries:
        """A token is a run of the letters A to Z in either case, or any other single character."""
        containers, counts, letter_before = [], [], False
        for at in range(0, len(text) + 1, BLOCK):
            points = np.frombuffer(text[at : at + BLOCK].encode("utf-32-le", "surrogatepass"), np.uint32)
            letters = (points | 32) - 97 < 26
            present = ~(letters & np.concatenate([[letter_before], letters[:-1]]))
            letter_before = bool(len(letters)) and bool(letters[-1])
            if at + BLOCK > len(text):
                present = np.append(present, True)
            containers.append(container(present))
            counts.append(int(np.count_nonzero(present)))
        return cls(containers, np.cumsum(counts))

    @property
    def tokens(self) -> int:
        return int(self.upto[-1]) - 1

    def select(self, k: int) -> int:
        """Where the text's first ``k`` tokens end."""
        block = int(np.searchsorted(self.upto, k, "right"))
        return block * BLOCK + self.containers[block].select(k - (int(self.upto[block - 1]) if block else 0))


def cuts(text: Column, one: Column, other: Column) -> Column:
    """A struct of the number of tokens ``n`` and the offsets ``first`` and ``second`` of two cuts.

    The cuts lie after ``one % (n + 1)`` and ``other % (n + 1)`` tokens, the smaller first.
    """

    @F.arrow_udf("n bigint, first bigint, second bigint")
    def find(texts: pa.Array, ones: pa.Array, others: pa.Array) -> pa.Array:
        rows = []
        for text, *draws in zip(texts, ones.to_pylist(), others.to_pylist()):
            found = Boundaries.of(text.as_py())
            low, high = sorted(d % (found.tokens + 1) for d in draws)
            rows.append((found.tokens, found.select(low), found.select(high)))
        columns = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n", "first", "second"])

    return find(F.coalesce(text, F.lit("")), one, other)


def draw(key: Column, seed: int, place: int) -> Column:
    """The ``place``-th of the unsigned 32-bit numbers drawn for ``key``; a null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("bigint")


def transform(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text with its middle moved to the end: ``id_col``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    ``n`` counts tokens.  ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first,
    for ``suffix_first_percent`` of the texts that are cut) or ``plain`` for texts that stay as
    they are: ``plain_percent`` of them, empty ones, and those that contain a marker.  What
    happens to a text depends on ``seed``, its id and the text alone.

    Null texts count as empty and null ids as an empty id, repeated rows give equal results,
    an empty table gives no rows, and other columns of ``docs`` are not read.
    """
    text, key = F.coalesce(F.col(text_col), F.lit("")), F.col(id_col)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    plain = (text == "") | marked | (draw(key, seed, 2) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw(key, seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = docs.select(key.alias("id"), text.alias("text"), form.alias("form"), cuts(text, draw(key, seed, 0), draw(key, seed, 1)).alias("cut"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
              .otherwise(F.col("text")))
    is_cut = F.col("form") != "plain"
    return rows.select(F.col("id").alias(id_col), F.col("cut.n").alias("n"), "form", F.when(is_cut, F.col("cut.first")).alias("prefix_chars"),
                       F.when(is_cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``transform`` turned into ``output``."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
