"""Collocations against a plain count of all word sequences."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from encore.llm import phrases


def plain_version(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        n, found = sizes[lang], []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        for p, a in candidates.items():
            if p not in inside:
                score, _, left, right = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((score, a, " ".join(p), left, right))
        found.sort(key=lambda r: (-r[0], -r[1], r[2].encode()))
        out += [(lang, i + 1, p, a, left, right, n, score) for i, (score, a, p, left, right) in enumerate(found[:top])]
    return sorted(out)


def rows() -> list[tuple]:
    rng = random.Random(8)
    common = ["a", "B", "of", "New", "york", "é", "中", "\x01", "a\x01", "-"]
    out = []
    for i in range(300):
        text = "".join(rng.choice([*common, *common, f"w{rng.randrange(500)}", "in the long run", "san francisco bay"]) + rng.choice("      \t,.\n") for _ in range(60))
        out.append((["en", "fr", None][i % 3], text))
    return [*out, out[0], ("en", None), ("xx", ""), ("en", " \n , "), ("fr", "one two " * 3000)]


@pytest.mark.parametrize("block", [phrases.BLOCK_BYTES, 500])
def test_collocations(spark, monkeypatch, block):
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows()], "lang string, text string, Phrase int").repartition(5)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    for least, top in ((8, 2000), (20, 15)):
        assert sorted(tuple(r) for r in phrases.collocations(docs, least, top).collect()) == plain_version(rows(), least, top)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_counts_are_dealt_out_before_they_are_added_up(spark, capsys):
    docs = spark.createDataFrame([("en", b"a b a"), ("en", b"a b, c"), ("fr", b"a")], "lang string, text binary").repartition(3)
    counted = phrases.counts(docs)
    capsys.readouterr()
    counted.explain()
    # What stands below the shuffle would hold all pairs of a task's texts in memory.
    _, below = capsys.readouterr().out.split("Exchange hashpartitioning")
    assert "Aggregate" not in below
    assert sorted(tuple(r) for r in counted.filter("pair IS NULL").select("lang", "phrase", "n").collect()) == [("en", "a", 3), ("en", "b", 2), ("en", "c", 1), ("fr", "a", 1)]
    assert sorted(r.n for r in counted.filter("pair IS NOT NULL").collect()) == [1, 2]
