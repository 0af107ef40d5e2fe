"""Phrases whose words keep company far more often than chance would have it.

Counts of word sequences are kept in weighted automata: a state stands for a sequence, its
arcs for the words that can follow, its weight for how often the sequence occurs.

1. Words and pairs of neighbours are counted.  A phrase can only be frequent if all pairs in
   it are, and a bit set of fixed size remembers those (some others pass; they only cost time).
2. Each task builds the automaton of a block of texts, state by state, and writes the
   sequences that end in it, with what they weigh.
3. Those are sorted and dealt out by ranges.  A task walks through its range in order and
   adds up the blocks' automata on the way.  It holds one path, since a state is complete once the
   walk has left it.  Only the path at either end of a range can go on in the next one.
4. The frequent sequences are matched with their own parts, to tell a phrase from words
   that are merely common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import work_dir

#: Words in the longest phrase.
LONGEST = 5
#: Bytes of text whose automaton is built in one go.
BLOCK_BYTES = 4 << 20
#: Bits of the set of frequent pairs of words.
BITS = 1 << 27
#: The best phrases of a language are first found in so many parts of its phrases.
PARTS = 64
#: Stands between pieces of text; no UTF-8 text has this byte.
STOP = b"\xff"
#: Small letters for capital ones, one kind of space, and a stop for every sign that ends a piece.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + STOP * 10)


def blocks(texts: pa.Array) -> Iterator[bytes]:
    """The texts one after another, each with ``STOP`` after it, in blocks that end once they have ``BLOCK_BYTES``."""
    held, size = [], 0
    for text in texts:
        held += [text.as_py(), STOP]
        size += len(held[-2])
        if size >= BLOCK_BYTES:
            yield b"".join(held)
            held, size = [], 0
    yield b"".join(held)


def words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array, int, int]]:
    """Language, word numbers and the words they stand for, block by block; ``STOP`` is a word here.

    Blocks of one text overlap by ``LONGEST - 1`` words.  The last numbers say how many words at the
    beginning are from the block before, and how many at the end are in the next one, too.
    """
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            for block in blocks(batch.column(1).filter(pc.equal(langs.indices, code))):
                data = block.translate(LETTERS).replace(STOP, b" \xff ")
                at, rest = 0, []
                while at < len(data):
                    end = data.find(b" ", at + 2 * BLOCK_BYTES)
                    end = len(data) if end < 0 else end
                    found = pa.array([*rest, *data[at:end].split()], pa.binary()).dictionary_encode()
                    following = found[-LONGEST + 1 :].to_pylist() if end < len(data) else []
                    yield lang, found.indices.to_numpy(), found.dictionary, len(rest), len(following)
                    rest, at = following, end


def pair_hashes(lang: str, numbers: np.ndarray, names: pa.Array) -> np.ndarray:
    """A 64-bit hash for every two neighbouring words of a language; 0 if one of them is ``STOP``."""
    import xxhash

    seed = xxhash.xxh32_intdigest(lang)
    word = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in names.to_pylist()), np.uint64, len(names))
    word[pc.equal(names, STOP).to_numpy(zero_copy_only=False)] = 0
    first, second = word[numbers[:-1]], word[numbers[1:]]
    pair = (first ^ first >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + second
    return np.where((first != 0) & (second != 0), pair, np.uint64(0))


def counts(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of every word (``lang`` and ``phrase``) and of every pair of neighbours (``pair``, a hash)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, names, earlier, _ in words(batches):
            n = np.bincount(numbers[earlier:], minlength=len(names))
            use = (n > 0) & ~pc.equal(names, STOP).to_numpy(zero_copy_only=False)
            pairs, times = np.unique(pair_hashes(lang, numbers[max(0, earlier - 1) :], names), return_counts=True)
            pairs, times = pairs[pairs != 0], times[pairs != 0]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * int(use.sum()) + [None] * len(pairs), pa.string()),
                                              pa.concat_arrays([names.filter(pa.array(use)), pa.nulls(len(pairs), pa.binary())]),
                                              pa.concat_arrays([pa.nulls(int(use.sum()), pa.int64()), pa.array(pairs.view(np.int64))]),
                                              pa.array(np.concatenate([n[use], times]), pa.int64())], names=["lang", "phrase", "pair", "n"])

    found = docs.mapInArrow(count, "lang string, phrase binary, pair bigint, n bigint").withColumn("phrase", F.col("phrase").cast("string"))
    # Blocks are counted already and share few pairs, so adding up before the shuffle would fill memory and save few rows.
    return found.repartition("lang", "phrase", "pair").groupBy("lang", "phrase", "pair").agg(F.sum("n").alias("n"))


def bit_set(pairs: DataFrame) -> np.ndarray:
    """A set of ``BITS`` bits with one for every ``pair``, as 64-bit numbers; its size does not depend on ``pairs``."""
    bit = F.col("pair").bitwiseAND(BITS - 1)
    found = pairs.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, int(pair & 63))")).alias("bits")).toArrow()
    out = np.zeros(BITS // 64, np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint64)


def automaton(numbers: np.ndarray, follows: np.ndarray, starts: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sequences of 2 to ``LONGEST`` words that end in the automaton of a block, with their weights.

    States are made level by level, a level's states being the distinct pairs of a state
    before and a word after it.  A sequence starts at each of the first ``starts`` places, goes
    on as long as the next word ``follows``, and weighs one.  Returns rows of word numbers for
    each length.
    """
    size = int(numbers.max(initial=0)) + 1
    at = np.flatnonzero(follows[:starts])
    state, path = numbers[at].astype(np.int64), np.arange(size)[:, None]
    for length in range(2, LONGEST + 1):
        arcs, state = np.unique(state * size + numbers[at + length - 1], return_inverse=True)
        path = np.concatenate([path[arcs // size], arcs[:, None] % size], axis=1)
        more = follows[at + length - 1] if length < LONGEST else np.zeros(len(at), bool)
        ends = np.bincount(state[~more], minlength=len(path))
        yield path[ends > 0], ends[ends > 0]
        at, state = at[more], state[more]


def block_sequences(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``lang``, ``words`` (a space after each) and ``n``: the sequences that end in the automata of all blocks."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)  # a fixed number of bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, names, _, later in words(batches):
            pairs = pair_hashes(lang, numbers, names)
            at = pairs & np.uint64(BITS - 1)
            follows = np.append((shared.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool) & (pairs != 0), False)
            for path, n in automaton(numbers, follows, len(numbers) - later):
                parts = [names.take(pa.array(column)) for column in path.T]
                joined = pc.binary_join_element_wise(*parts, b"", b" ")
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), joined, pa.array(n, pa.int64())], names=["lang", "words", "n"])

    return docs.mapInArrow(build, "lang string, words binary, n bigint")


def united(sequences: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the sequences of two words or more that occur ``least`` times, beginnings of longer ones included."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[list] = []  # word, weight and whether other ranges may add to it, for each state
        lang, rows, first = None, [], True

        def leave(depth: int, last: bool = False) -> None:
            while len(path) > depth:
                word, n, shared = path.pop()
                if path:
                    path[-1][1] += n
                    if n >= least or shared or last:
                        rows.append((lang, b" ".join([*(s[0] for s in path), word]), n))

        def batch() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[], [], []]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.binary(), pa.int64()))], names=["lang", "phrase", "n"])

        for found in batches:
            for language, sequence, n in zip(*(c.to_pylist() for c in found.columns)):
                names = sequence.split()
                same = 0
                if language == lang:
                    while same < len(path) and same < len(names) and path[same][0] == names[same]:
                        same += 1
                leave(same)
                lang = language
                path.extend([name, 0, first] for name in names[same:])
                path[-1][1] += n
                first = False
            yield batch()
        leave(0, last=True)
        yield batch()

    ranges = sequences.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
    found = ranges.mapInArrow(walk, "lang string, phrase binary, n bigint").groupBy("lang", F.col("phrase").cast("string").alias("phrase"))
    return found.agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


def joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would meet by chance.

    Phrases have two to five words within a piece of text between signs such as commas, occur
    ``least`` times or more, and are no part of a longer phrase that occurs as often.  With
    ``a`` occurrences among ``n`` words, a phrase cut into parts of ``l`` and ``r`` occurrences
    scores ``1000 * a * n / (l * r)``, rounded down; its worst cut counts, the first of equal
    ones.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the
    more frequent phrase, then to the smaller in byte order.

    Null texts count as empty, rows without a language are taken together as ``und``, repeated
    rows count each, an empty table gives no rows, and other columns of ``docs`` are not read.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "phrases")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    # Rare pairs are not needed again; all words are, for their total.
    counted = saved(counts(texts).filter(F.col("pair").isNull() | (F.col("n") >= least)), "counts")
    single = counted.filter("pair IS NULL").select("lang", "phrase", "n")
    sequences = saved(block_sequences(texts, bit_set(counted.filter("pair IS NOT NULL"))), "sequences")
    found = saved(united(sequences, least), "phrases").withColumnRenamed("n", "a")
    parts = found.select("lang", "phrase", "a").union(single.filter(F.col("n") >= least))

    # A longer phrase that occurs as often as a part of it has an only one word longer part that does, too.
    words = F.split("phrase", " ")
    inner = found.filter(F.size(words) > 2).select("lang", F.explode(F.array(joined(words, 1, F.size(words) - 1), joined(words, 2, F.size(words)))).alias("phrase"), "a")
    kept = found.join(inner, ["lang", "phrase", "a"], "left_anti")

    cuts = kept.withColumn("words", words).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.col("words"), 1, F.col("k")).alias("left"), joined(F.col("words"), F.col("k") + 1, F.size("words")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count)), ["lang", side])
    cuts = cuts.join(single.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    exact = [F.col(c).cast("decimal(18,0)").alias(c) for c in ("a", "n", "l", "r")]  # products are exact up to 38 digits
    scored = cuts.select("lang", "phrase", "k", *exact).withColumn("score", F.expr("(1000 * a * n) div (l * r)"))
    worst = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = worst.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for group in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
        ranked = ranked.withColumn("rank", place).filter(F.col("rank") <= top)
    numbers = {"rank": "rank", "a": "a", "l": "cut.l", "r": "cut.r", "n": "n", "score": "cut.score"}
    columns = {name: F.col(c).cast("bigint").alias(name) for name, c in numbers.items()}
    return ranked.select("lang", columns.pop("rank"), "phrase", *columns.values())
