"""Removal of long byte strings that occur more than once in a corpus.

All windows of the threshold length would have to be sorted as suffixes, but only through
that length, and only groups of equal ones matter.  So they are sorted by one digit at a
time, the most significant first, and whatever is alone in its group is done with:

1. the anchor, a shorter string that equal windows choose alike (the one of smallest hash);
2. the whole run of neighbouring windows that share an anchor;
3. for runs that differ only at their edges, the bytes that all windows of a part of the run
   share, and then single windows.

Windows of a run lie next to each other, so a run is compared by its first and last window,
which together cover its text.  Groups are only counted, never gathered, and a group that is
settled sends one member on, for others to be compared with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import work_dir

#: Bytes of an anchor, as a share of the window.
ANCHOR_SHARE = 4
#: Windows per part of a run in the later passes.
PART_WINDOWS = (16, 1)
#: Windows whose hashes are held at once.
BLOCK = 1 << 20

RUNS = "key binary, at bigint, n int, digit bigint, place int, head bigint, tail bigint"
COLUMNS = [c.split()[0] for c in RUNS.split(", ")]


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random odd number per byte value, and the powers of a base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    rows = []
    for b in (base, pow(base, -1, 1 << 64)):
        row = np.full(size, b, np.uint64)
        row[0] = 1
        rows.append(np.cumprod(row))
    return np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1), *rows


def hashes(sums: np.ndarray, inverse: np.ndarray, length: int, starts: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the strings of ``length`` bytes at ``starts``, or at every place, from running sums over the text."""
    if starts is None:
        h = (sums[length:] - sums[:-length]) * inverse[: len(sums) - length]
    else:
        h = (sums[starts + length] - sums[starts]) * inverse[starts]
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h ^ h >> np.uint64(32)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    out, step = values, 1
    while 2 * step <= width:
        out = np.minimum(out[:-step], out[step:])
        step *= 2
    rest = width - step
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def window_hashes(sums: np.ndarray, inverse: np.ndarray, window: int, start: int, at: np.ndarray) -> np.ndarray:
    return hashes(sums, inverse, window, at - start).view(np.int64)


def runs(data: bytes, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of ``at``, ``n``, ``digit``, ``place`` for all runs, with the hashes of windows on request.

    ``place`` is the distance from the run's first window to the anchor, whose hash is ``digit``.
    """
    anchor = window // ANCHOR_SHARE
    letters, power, inverse = powers(BLOCK + window)
    for start in range(0, len(data) - window + 1, BLOCK):
        text = np.frombuffer(data, np.uint8, min(BLOCK + window - 1, len(data) - start), start)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[text] * power[: len(text)])])
        grams = hashes(sums, inverse, anchor)
        low = np.uint64((1 << 21) - 1)  # the place breaks ties, leftmost first
        best = smallest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - anchor + 1) & low
        first = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
        chosen = best[first].astype(np.int64)
        yield first + start, np.diff(np.append(first, len(best))), grams[chosen].view(np.int64), chosen - first, partial(window_hashes, sums, inverse, window, start)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key`` (128 bits, the same for repeated rows), ``id`` and the text as ``data``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("\n"), text))
    return docs.select(F.unhex(digest).alias("key"), F.col(id_col).alias("id"), text.cast("binary").alias("data"))


def table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """``df`` written to the run's shared folder and read back."""
    df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def batch(key: pa.Scalar, columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """Rows of one text: its ``key`` beside the ``columns``."""
    return pa.RecordBatch.from_arrays([pa.repeat(key, len(columns[0])), *(pa.array(c) for c in columns)], names=names)


def anchors(source: DataFrame, window: int) -> DataFrame:
    """One row per run: the text's ``key`` and the ``digit`` of the run's anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for key, data in zip(rows.column(0), rows.column(1)):
                for _, _, digit, *_ in runs(data.as_py(), window):
                    yield batch(key, [digit], ["key", "digit"])

    return source.filter(F.octet_length("data") >= window).select("key", "data").mapInArrow(find, "key binary, digit bigint")


def shared_runs(texts: DataFrame, window: int) -> DataFrame:
    """``RUNS`` whose anchor is among the text's ``digits``, with the hashes of their outer windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for key, digits, data, rows_alike in zip(rows.column(0), rows.column(1), rows.column(2), rows.column(3).to_pylist()):
                wanted = digits.values.to_numpy()
                for at, n, digit, place, hashed in runs(data.as_py(), window):
                    use = np.isin(digit, wanted)
                    at, n = at[use], n[use]
                    found = batch(key, [at, n.astype(np.int32), digit[use], place[use].astype(np.int32),
                                   hashed(at), hashed(at + n - 1)], COLUMNS)
                    yield from [found] * min(rows_alike, 2)  # a repeated row is enough to repeat its strings

    return texts.select("key", "digits", "data", "rows_alike").mapInArrow(find, RUNS)


def parted_runs(open_runs: DataFrame, texts: DataFrame, window: int, size: int) -> DataFrame:
    """Open runs in parts of up to ``size`` windows, cut at the same distances from the anchor everywhere.

    A part's ``digit`` is what all windows at its distances have in common, so parts can only
    share a window if they share the digit.
    """
    listed = open_runs.groupBy("key").agg(F.collect_list(F.struct("at", "n", "place")).alias("runs"))

    def parts(text: bytes, at: int, n: int, place: int) -> tuple[np.ndarray, ...]:
        letters, power, inverse = powers(BLOCK + window)
        data = np.frombuffer(text, np.uint8, n + window - 1, at)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[data] * power[: len(data)])])
        places = place - np.arange(n)
        first = np.flatnonzero(np.concatenate([[True], places[1:] // size != places[:-1] // size]))
        sizes = np.diff(np.append(first, n))
        nearest = places[first] // size * size  # the part's smallest distance, were it whole
        common = hashes(sums, inverse, window - size + 1, first + places[first] - nearest)
        digit = common + nearest.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        ends = [hashes(sums, inverse, window, s).view(np.int64) for s in (first, first + sizes - 1)]
        return at + first, sizes.astype(np.int32), digit.view(np.int64), places[first].astype(np.int32), *ends

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for key, found, data in zip(rows.column(0), rows.column(1), rows.column(2)):
                text = data.as_py()
                columns = zip(*(parts(text, *run) for run in zip(*(c.to_pylist() for c in found.values.flatten()))))
                columns = [np.concatenate(c) for c in columns]
                yield batch(key, columns, COLUMNS)

    return listed.join(texts.select("key", "data"), "key").select("key", "runs", "data").mapInArrow(find, RUNS)


def sort_pass(found: DataFrame, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Groups equal runs: (``key``, ``at``, ``n`` of those that repeat; runs still open)."""
    same = ["digit", "place", "n", "head", "tail"]
    groups = found.groupBy(*same).agg(F.count("*").alias("members"), F.min(F.struct("key", "at")).alias("one"))
    groups = table(groups, folder, f"{name}-groups")
    alone, several = groups.filter("members = 1"), groups.filter("members > 1")
    repeated = found.join(several.select(same), same).select("key", "at", "n")
    needed = several.join(alone.select("digit").distinct(), "digit", "left_semi")
    contested = needed.select("digit").union(alone.groupBy("digit").agg(F.count("*").alias("c")).filter("c > 1").select("digit")).distinct()
    rest = alone.join(contested, "digit", "left_semi").select(*alone.columns).union(needed.select(*alone.columns))
    return repeated, rest.select("one.key", "one.at", "n", "place")


def without_repeats(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts that lose bytes because a string of ``window`` bytes over them also starts elsewhere.

    Returns ``key``, ``spans`` (removed runs as ``start`` and ``end`` in bytes) and ``kept``,
    the remaining bytes; ``keyed`` gives each row of ``docs`` its key.  Strings are compared
    within and across texts and judged on the input, not on what is left.  Null texts count
    as empty; rows that repeat a text of ``window`` bytes or more lose all of it; an empty
    table gives no rows; other columns of ``docs`` are not read.
    """
    folder = work_dir(docs.sparkSession, "repeats")
    source = keyed(docs, id_col, text_col)
    found = table(anchors(source, window), folder, "anchors")
    # As a table of its own, it meets the anchors in a join whose crowded keys Spark splits.
    shared = table(found.groupBy("digit").agg(F.count("*").alias("n")).filter("n > 1").select("digit"), folder, "shared")
    wanted = found.join(shared, "digit").groupBy("key").agg(F.collect_set("digit").alias("digits"))
    texts = source.select("key", "data").join(wanted, "key").groupBy("key").agg(
        F.first("data").alias("data"), F.first("digits").alias("digits"), F.count("*").alias("rows_alike"))
    texts = table(texts, folder, "texts")

    current = table(shared_runs(texts, window), folder, "runs")
    repeated, rest = sort_pass(current, folder, "runs")
    spans = [repeated]
    for size in PART_WINDOWS:
        current = table(parted_runs(rest, texts, window, size), folder, f"parts-{size}")
        repeated, rest = sort_pass(current, folder, f"parts-{size}")
        spans.append(repeated)
    covered = spans[0].union(spans[1]).union(spans[2]).groupBy("key").agg(F.collect_list(F.struct("at", "n")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for key, starts, data in zip(rows.column(0), rows.column(1), rows.column(2)):
                at, n = (c.to_numpy() for c in starts.values.flatten())
                order = np.argsort(at, kind="stable")
                begin, end = at[order], np.maximum.accumulate((at + n + window - 1)[order])
                new = np.concatenate([[True], begin[1:] > end[:-1]])
                begin, end = begin[new], end[np.concatenate([new[1:], [True]])]
                text = data.as_py()
                kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)]))
                spans = pa.array([[{"start": a, "end": b} for a, b in zip(begin.tolist(), end.tolist())]], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()]), spans, pa.array([kept], pa.binary())], names=["key", "spans", "kept"])

    joined = covered.join(texts.select("key", "data"), "key").select("key", "runs", "data")
    return joined.mapInArrow(cut, "key binary, spans array<struct<start:bigint,end:bigint>>, kept binary")
