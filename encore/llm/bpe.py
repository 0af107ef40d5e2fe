"""Byte-pair encoding with a segment tree, and decoding.

Every leaf of the tree stands for two neighbouring tokens and holds the rank of their
merge; the root then names the leftmost merge of lowest rank.  A merge changes three
leaves, and only the nodes above them are computed again, so a piece of n bytes takes
n log n steps however long it is.  Pieces of similar length are encoded side by side, each
in its own row of the same arrays, and the ids of words that come again are remembered.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.encoders import BYTE_LEVEL_SPLIT, byte_letters, read_vocabulary

#: In a leaf, the place of the pair takes the low bits and the rank the high ones.
PLACE_BITS = 32
NO_MERGE = np.iinfo(np.int64).max
#: Cells of one batch of rows.
BATCH_CELLS = 2_000_000
#: Pieces of more bytes are merged one by one.
LONG_PIECE = 512
#: Words and pieces are forgotten beyond this many.
REMEMBERED = 600_000
#: Texts encoded together, in characters.
GROUP_CHARS = 2_000_000


class Merges:
    """The merge table, looked up for whole arrays of pairs."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self._pairs, self._ranks = pairs[order], order
        self.ranks = {(vocabulary[a], vocabulary[b]): i for i, (a, b) in enumerate(merges)}

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Leaf values of pairs; a token below 0 is no token."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        found = (self._pairs[at] == pair) & (left >= 0) & (right >= 0)
        return np.where(found, self._ranks[at] << PLACE_BITS | place, NO_MERGE)


def merge_rows(tokens: np.ndarray, merges: Merges) -> np.ndarray:
    """Merges each row of ``tokens`` (width a power of two, -1 behind the end) until no pair can be.

    Returns the same shape, with -1 for tokens that went into the one before them.
    """
    rows, width = tokens.shape
    place = np.broadcast_to(np.arange(width), tokens.shape)
    following = np.concatenate([tokens[:, 1:], np.full((rows, 1), -1)], axis=1)
    tree = np.full((rows, 2 * width), NO_MERGE)
    tree[:, width:] = merges.leaves(tokens, following, place)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    # Neighbours by place, with a spare cell at the end for "none".
    cell = width + 1
    after = np.tile(np.minimum(np.arange(1, cell + 1), width), rows)
    before = np.tile(np.r_[width, np.arange(width)], rows)
    token = np.concatenate([tokens, np.full((rows, 1), -1)], axis=1).ravel()
    tree = tree.ravel()
    row = np.arange(rows)
    while True:
        root = tree[row * 2 * width + 1]
        open_ = root != NO_MERGE
        row, root = row[open_], root[open_]
        if not len(row):
            return token.reshape(rows, cell)[:, :width]
        base, trunk = row * cell, row * 2 * width
        left = root & ((1 << PLACE_BITS) - 1)
        right = after[base + left]
        beyond, previous = after[base + right], before[base + left]
        made = merges.made[root >> PLACE_BITS]
        token[base + left], token[base + right] = made, -1
        after[base + left] = beyond
        before[base + beyond] = np.where(beyond < width, left, width)
        tree[trunk + width + left] = merges.leaves(made, token[base + beyond], left)
        tree[trunk + width + right] = NO_MERGE
        has = previous < width
        tree[(trunk + width + previous)[has]] = merges.leaves(token[base + previous], made, previous)[has]
        nodes = [width + left, width + right, np.where(has, width + previous, width + left)]
        for _ in range(width.bit_length() - 1):
            nodes = [n >> 1 for n in nodes]
            for n in nodes:
                tree[trunk + n] = np.minimum(tree[trunk + 2 * n], tree[trunk + 2 * n + 1])


def merge_long(tokens: list[int], merges: Merges) -> list[int]:
    """``merge_rows`` for one long piece: the same tree in plain lists, quicker for a single row."""
    width = 1 << (len(tokens) - 1).bit_length()
    ranks, made = merges.ranks, merges.made.tolist()
    tree = [NO_MERGE] * (2 * width)
    for i, pair in enumerate(zip(tokens, tokens[1:])):
        if pair in ranks:
            tree[width + i] = ranks[pair] << PLACE_BITS | i
    for n in range(width - 1, 0, -1):
        tree[n] = min(tree[2 * n], tree[2 * n + 1])
    token: list[int] = [*tokens, -1]
    after, before = [*range(1, len(tokens) + 1), -1], [*range(-1, len(tokens) - 1), -1]
    end = len(tokens)

    def put(place: int, value: int) -> None:
        n = width + place
        tree[n] = value
        while n > 1:
            n >>= 1
            tree[n] = min(tree[2 * n], tree[2 * n + 1])

    def leaf(place: int) -> int:
        rank = ranks.get((token[place], token[after[place]]))
        return NO_MERGE if rank is None else rank << PLACE_BITS | place

    while tree[1] != NO_MERGE:
        left = tree[1] & ((1 << PLACE_BITS) - 1)
        right = after[left]
        token[left], token[right] = made[tree[1] >> PLACE_BITS], -1
        after[left] = after[right]
        if after[right] != end:
            before[after[right]] = left
        put(right, NO_MERGE)
        put(left, leaf(left))
        if before[left] >= 0:
            put(before[left], leaf(before[left]))
    return [t for t in token if t >= 0]


class BytePairCoder:
    """Encodes and decodes texts with a byte-level vocabulary."""

    def __init__(self, path: str):
        import regex

        vocabulary, self._special, merges = read_vocabulary(path)
        letters = byte_letters()
        self._merges = Merges(vocabulary, merges)
        self._first = np.empty(256, np.int64)
        for letter, byte in letters.items():
            self._first[byte] = vocabulary[letter]
        known = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items()}
        known |= {i: t.encode() for t, i in self._special.items()}
        self._bytes = [known.get(i, b"") for i in range(max(known) + 1)]
        self._split = regex.compile(BYTE_LEVEL_SPLIT).findall
        self._special_cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._pieces: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as little-endian unsigned 32-bit integers."""
        raw = [p.encode() for p in pieces]
        out: list[bytes] = [b""] * len(raw)
        by_width: dict[int, list[int]] = {}
        for i, b in enumerate(raw):
            by_width.setdefault(1 << max(1, (len(b) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            if width > LONG_PIECE:
                for i in members:
                    out[i] = np.array(merge_long(self._first[list(raw[i])].tolist(), self._merges), "<u4").tobytes()
                continue
            step = max(1, BATCH_CELLS // width)
            for at in range(0, len(members), step):
                group = members[at : at + step]
                data = np.frombuffer(b"".join(raw[i].ljust(width, b"\0") for i in group), np.uint8).reshape(-1, width)
                sizes = np.array([len(raw[i]) for i in group])
                tokens = np.where(np.arange(width) < sizes[:, None], self._first[data], -1)
                merged = merge_rows(tokens, self._merges)
                kept = merged >= 0
                ids = merged[kept].astype("<u4").tobytes()
                ends = (4 * np.cumsum(kept.sum(axis=1))).tolist()
                start = 0
                for i, end in zip(group, ends):
                    out[i] = ids[start:end]
                    start = end
        return out

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts or parts of texts without special strings."""
        split = [self._split(t) for t in texts]
        known = self._pieces
        new = list({p for pieces in split for p in pieces if p not in known})
        own = dict(zip(new, self.merge(new)))
        known.update(own)
        ids = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
        if len(known) > REMEMBERED:
            self._pieces = {}
        return ids

    def _whole(self, text: str) -> bytes:
        parts = self._special_cut.split(text) if self._special_cut else [text]
        ids = self._plain(parts[::2])
        for i, special in enumerate(parts[1::2]):
            ids[i] += np.array([self._special[special]], "<u4").tobytes()
        return b"".join(ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts.

        No token crosses the place before a single space, so a text is put together from
        its words; one with special strings or longer white space is encoded as a whole.
        """
        if len(self._words) > REMEMBERED:
            self._words = {}
        words = [t.split(" ") for t in texts]
        firsts = self._plain([w[0] for w in words])
        new = {w for ws in words for w in ws[1:] if w not in self._words}
        odd = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        new = list(new - odd)
        self._words.update(zip(new, self._plain([" " + w for w in new])))
        out = []
        for text, first, ws in zip(texts, firsts, words):
            special = self._special_cut is not None and self._special_cut.search(text)
            if special or ws[0][-1:].isspace() or not ws[0] or (odd and not odd.isdisjoint(ws[1:])):
                out.append(self._whole(text))
            else:
                del ws[0]
                out.append(first + b"".join(map(self._words.__getitem__, ws)))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are no UTF-8 become the replacement character."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(path: str) -> BytePairCoder:
    return BytePairCoder(path)


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """A struct of the text's ``ids`` (little-endian unsigned 32-bit integers) and what they ``decoded`` to."""

    @F.arrow_udf("ids binary, decoded string")
    def code(texts: pa.Array) -> pa.Array:
        use, ids, decoded = coder(tokenizer), [], []
        group: list[str] = []
        size = 0
        for i, value in enumerate(texts):
            group.append(value.as_py())
            size += len(group[-1])
            if size >= GROUP_CHARS or i == len(texts) - 1:
                ids += (found := use.encode(group))
                decoded += map(use.decode, found)
                group, size = [], 0
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["ids", "decoded"])

    return code(F.coalesce(text, F.lit("")))


def code_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``ids`` and ``decoded`` of every row of ``docs``.

    Null texts count as empty (no ids), repeated rows are encoded each, an empty table gives
    no rows, and other columns of ``docs``, whatever their names, are not read.
    """
    coded = docs.select(F.col(id_col), encode_and_decode(F.col(text_col), tokenizer).alias("coded"))
    return coded.select(F.col(id_col), "coded.ids", "coded.decoded")
