"""Packing documents into token windows of one fixed size.

Each task packs the documents it reads, block by block, so nothing is shuffled and a
block's size bounds the memory.  Documents are cut at window size; for the remaining tails
of a block, shallow combinations of lengths that fill a window are enumerated, non-negative
least squares finds how often to repeat each one to use up the histogram of lengths, and
the rounded-down plan is carried out.  What is left over is packed greedily, and what
greedy packing cannot fit well is joined and cut at window size.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.encoders import encoder

#: Tokens that are packed together in one go.
BLOCK_TOKENS = 8_000_000
#: The most common tail lengths, each tried as the third member of a combination.
COMMON_LENGTHS = 16
#: Steps of the least-squares solution.
SOLVER_STEPS = 150

SCHEMA = "id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(slots=True)
class Piece:
    """A run of one document's token ids; ``ids`` holds four bytes for each."""

    id: int
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.id, self.start, self.ids[: 4 * at], self.doc_tokens),
                Piece(self.id, self.start + at, self.ids[4 * at :], self.doc_tokens))


def combinations(histogram: np.ndarray, window: int) -> np.ndarray:
    """Rows of two or three lengths that sum to ``window``; a missing third is 0."""
    present = np.flatnonzero(histogram)
    thirds = present[np.argsort(-histogram[present], kind="stable")][:COMMON_LENGTHS]
    rows = []
    for c in (0, *thirds):
        a = present[2 * present >= window - c]
        b = window - c - a
        ok = (b > 0) & (b <= a)
        a, b = a[ok], b[ok]
        ok = histogram[b] > 0
        rows.append(np.stack([a[ok], b[ok], np.full(ok.sum(), c)], axis=1))
    return np.unique(np.sort(np.concatenate(rows), axis=1), axis=0)


def repeat_counts(rows: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative ``x`` that brings ``rows`` repeated ``x`` times closest to ``histogram``.

    Multiplicative steps keep ``x`` non-negative and never increase the squared error.
    """
    weight = (rows > 0).astype(float)
    target = (histogram[rows] * weight).sum(axis=1)
    x = np.full(len(rows), histogram.sum() / max(1, 3 * len(rows)))
    for _ in range(SOLVER_STEPS):
        used = np.bincount(rows.ravel(), (weight * x[:, None]).ravel(), minlength=len(histogram))
        x *= target / np.maximum((used[rows] * weight).sum(axis=1), 1e-12)
    return x


def plan(lengths: list[int], window: int, slack: int) -> tuple[list[list[int]], list[int]]:
    """Groups of indexes into ``lengths`` (all below ``window``) that fill windows to within
    ``slack``, and the indexes that are left."""
    by_length: dict[int, list[int]] = {}
    for i, n in enumerate(lengths):
        by_length.setdefault(n, []).append(i)
    full: list[list[int]] = []
    histogram = np.bincount(lengths, minlength=window + 1) if lengths else np.zeros(window + 1, int)
    rows = combinations(histogram, window) if lengths else np.zeros((0, 3), int)
    if len(rows):
        x = np.floor(repeat_counts(rows, histogram) + 1e-6).astype(int)
        for k in np.argsort(-x, kind="stable"):
            if not x[k]:
                break
            members = [int(n) for n in rows[k] if n]
            for _ in range(x[k]):
                if any(len(by_length[n]) < members.count(n) for n in members):
                    break
                full.append([by_length[n].pop() for n in members])
    left: list[int] = []
    sizes = sorted(n for n, found in by_length.items() if found)
    while sizes:
        group, room = [], window
        while room and (at := bisect_right(sizes, room)):
            n = sizes[at - 1]
            group.append(by_length[n].pop())
            room -= n
            if not by_length[n]:
                del sizes[at - 1]
        (full.append if room <= slack else left.extend)(group)
    return full, left


def joined(pieces: list[Piece], sizes: Iterator[int]) -> Iterator[list[Piece]]:
    """The pieces one after another, cut into sequences of the given sizes."""
    todo = pieces[::-1]
    for size in sizes:
        group, room = [], size
        while room:
            piece = todo.pop()
            if piece.length > room:
                piece, rest = piece.cut(room)
                todo.append(rest)
            group.append(piece)
            room -= piece.length
        yield group


def pack_block(pieces: list[Piece], window: int, slack: int, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """The sequences of one block and the pieces (less than a window) that go to the next.

    The last block of a task leaves nothing: its rest is cut into sequences whose lengths
    are powers of two, which need no padding.
    """
    out, tails = [], []
    for piece in pieces:
        while piece.length >= window:
            head, piece = piece.cut(window)
            out.append([head])
        if piece.length:
            tails.append(piece)
    full, left = plan([p.length for p in tails], window, slack)
    out += [[tails[i] for i in group] for group in full]
    rest = [tails[i] for i in left]
    total = sum(p.length for p in rest)
    sizes = [window] * (total // window)
    over = total % window
    bits = [1 << b for b in reversed(range(over.bit_length())) if over >> b & 1]
    sequences = list(joined(rest, iter(sizes + bits)))
    out += sequences[: len(sizes)]
    if last:
        return out + sequences[len(sizes) :], []
    return out, [p for group in sequences[len(sizes) :] for p in group]


def pack(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, slack: int = 8,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of at most ``window`` tokens.

    A document is the ids of its text and then ``end_id``.  Returns one row per piece:
    ``id_col``, ``start`` (the document's ids before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    A full sequence lacks at most ``slack`` tokens; shorter ones have a power of two.

    Null texts count as empty, so they are ``end_id`` alone; repeated rows are packed each;
    an empty table gives no rows; other columns of ``docs`` are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = encoder(tokenizer).ids, np.array([end_id], "<u4").tobytes()
        next_sequence = TaskContext.get().partitionId() << 32
        held: list[Piece] = []
        tokens = 0

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, tokens, next_sequence
            sequences, held = pack_block(held, window, slack, last)
            tokens = sum(p.length for p in held)
            for at in range(0, len(sequences), 2_000):
                rows = []
                for sequence in sequences[at : at + 2_000]:
                    offset = 0
                    for p in sequence:
                        rows.append((p.id, p.start, p.length, p.ids, p.doc_tokens, next_sequence, offset))
                        offset += p.length
                    next_sequence += 1
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[c.split()[0] for c in SCHEMA.split(", ")])

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = ids(text.as_py()) + end
                held.append(Piece(doc, 0, found, len(found) // 4))
                tokens += len(found) // 4
                if tokens >= BLOCK_TOKENS:
                    yield from packed(False)
        yield from packed(True)

    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return source.mapInArrow(run, SCHEMA).withColumnRenamed("id", id_col)
