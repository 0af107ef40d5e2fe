"""Quality rules for whole texts, with repetition measured on a suffix array.

The words of many documents are sorted as suffixes in one array, by prefix doubling with
numpy; a document's words only compare with its own.  The longest prefix that a suffix
shares with its neighbours bounds the longest repeated run that starts there, so the runs
together cover every maximal repeated substring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
#: Texts sorted together, in bytes.
GROUP_BYTES = 3_000_000
#: Suffixes are compared all at once up to this many words, and one by one beyond.
SHORT = 32

FEATURES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
            "repeated_words bigint, longest_repeat bigint")


@dataclass(frozen=True)
class Limits:
    """Texts beyond any of these are rejected."""

    least_words: int = 50
    repeat_percent: int = 50  #: of words in 3-word windows that come twice or more
    run_words: int = 10  #: repeated runs count from this length
    run_percent: int = 30  #: of words in such runs
    longest_run_percent: int = 25  #: of words in the longest one


def in_order(words: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``words`` start, in ascending order."""
    n = len(words)
    _, inverse, counts = np.unique(words, return_inverse=True, return_counts=True)
    rank, active = (np.cumsum(counts) - counts)[inverse], np.flatnonzero(counts[inverse] > 1)
    del inverse
    step = 1
    while len(active):  # the order by 2 * step words, from the order by step words
        a, b = rank[active], rank[active + step]
        order = np.argsort(a * n + b, kind="stable")
        a, b, place = a[order], b[order], np.arange(len(order))
        group = np.concatenate([[True], a[1:] != a[:-1]])
        part = group | np.concatenate([[True], b[1:] != b[:-1]])
        start = np.maximum.accumulate(np.where(part, place, 0))
        rank[active[order]] = a + start - np.maximum.accumulate(np.where(group, place, 0))
        alone = part & np.concatenate([part[1:], [True]])
        active = np.sort(active[order[~alone]])
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes


def common_prefix(words: np.ndarray, i: int, j: int) -> int:
    """How many words the suffixes at ``i`` and ``j`` share, compared in growing blocks."""
    done, size = 0, 256
    while True:
        size = min(size, len(words) - max(i, j) - done)
        differ = words[i + done : i + done + size] != words[j + done : j + done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, 2 * size


def shared_words(words: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each place, how many words its suffix shares with the one before it in order.

    Where the same word stands ahead of both suffixes, they share one word less than the pair
    that starts with that word.  So words are only compared at the other places.
    """
    before = np.full(len(words), -1)
    before[suffixes[1:]] = suffixes[:-1]
    follows = before > 0
    follows[0] = False
    follows[1:] &= words[before[1:] - 1] == words[:-1]
    heads = np.flatnonzero(~follows)
    length, live = np.zeros(len(heads), np.int64), np.flatnonzero(before[heads] >= 0)
    for n in range(SHORT):
        live = live[words[heads[live] + n] == words[before[heads[live]] + n]]
        length[live] += 1
    for k in live:
        length[k] = common_prefix(words, heads[k], before[heads[k]])
    head = np.cumsum(~follows) - 1
    return length[head] - (np.arange(len(words)) - heads[head])


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest run from there that also starts elsewhere.

    ``words`` are numbers, each document's own, with a number of its own after each document.
    """
    suffixes = in_order(words)
    shared = shared_words(words, suffixes)
    longest, first, second = shared.copy(), suffixes[:-1], suffixes[1:]
    longest[first] = np.maximum(shared[first], shared[second])
    return longest


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which places lie in a run of at least ``least`` words."""
    starts = np.flatnonzero(lengths >= least)
    change = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths[starts], -1)
    return np.cumsum(change[:-1]) > 0


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def measure(texts: pa.Array, run_words: int) -> list[np.ndarray]:
    """The columns of ``FEATURES`` for a group of texts."""
    split = pc.ascii_split_whitespace(texts)
    owner, words = pc.list_parent_indices(split).to_numpy(), pc.list_flatten(split)
    visible = pc.greater(pc.binary_length(words), 0)
    owner, words = owner[visible.to_numpy(zero_copy_only=False)], words.filter(visible)
    n = len(texts)
    n_words = np.bincount(owner, minlength=n)
    chars = np.bincount(owner, pc.utf8_length(words).to_numpy(), minlength=n).astype(np.int64)
    coded = words.dictionary_encode()
    span = len(coded.dictionary) + 1
    # One more number behind each document's words ends it.
    numbers = np.concatenate([owner * span + coded.indices.to_numpy(), np.arange(n) * span + span - 1])
    whose = np.concatenate([owner, np.arange(n)])
    order = np.argsort(whose, kind="stable")
    longest, whose = longest_repeats(numbers[order]), whose[order]
    in_threes = np.bincount(whose, covered(np.where(longest >= 3, 3, 0), 3), minlength=n).astype(np.int64)
    in_runs = np.bincount(whose, covered(longest, run_words), minlength=n).astype(np.int64)
    top = np.zeros(n, np.int64)
    np.maximum.at(top, whose, longest)
    plain = texts.to_pylist()
    symbols = np.array([sum(map(t.count, SYMBOLS)) for t in plain], np.int64)
    lines = np.array([repeated_lines(t) for t in plain], np.int64)
    return [n_words, chars, symbols, lines, in_threes, in_runs, top]


def features(text: Column, run_words: int) -> Column:
    """A struct of ``FEATURES``; null counts as empty."""

    @F.arrow_udf(FEATURES)
    def run(texts: pa.Array) -> pa.Array:
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // GROUP_BYTES)) + 1
        parts = [measure(texts[a:b], run_words) for a, b in zip([0, *cuts], [*cuts, len(texts)]) if b > a]
        names = [f.split()[0] for f in FEATURES.split(", ")]
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return run(F.coalesce(text, F.lit("")))


def judge(docs: DataFrame, text_col: str = "text", limits: Limits = Limits(), into: str = "quality") -> DataFrame:
    """``docs`` with a struct ``into``: the ``FEATURES``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has too few words or too many in repeated 3-word
    windows; it is kept if it passes them and long repeated runs neither cover too much of
    it nor hold too long a run.  Null texts have no words and fail.  Repeated rows get equal
    verdicts, an empty table gives no rows, and every column of ``docs`` stays; ``into`` must
    be a name that ``docs`` does not have.
    """
    if into.lower() in map(str.lower, docs.columns):
        raise ValueError(f"the table already has a column {into}")
    q = F.col(into)
    failed = (q.n_words < limits.least_words) | (100 * q.n_repeat_words > limits.repeat_percent * q.n_words)
    repetitive = (100 * q.repeated_words > limits.run_percent * q.n_words) | (100 * q.longest_repeat > limits.longest_run_percent * q.n_words)
    found = docs.withColumn(into, features(F.col(text_col), limits.run_words))
    return found.withColumn(into, q.withField("base_failed", failed).withField("kept", ~failed & ~repetitive))
