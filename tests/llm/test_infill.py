"""Fill-in-the-middle texts against a plain version, with boundaries in every kind of container."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from encore.llm import infill


def texts() -> list[str | None]:
    rng = random.Random(7)
    words = " ".join("".join(rng.choices("abcdeXYZ", k=rng.randint(1, 400))) for _ in range(900))
    return [None, "", "a", "é", "Abc, d1\n\n", "a<P>b", "x <M", "S> y", "中é a" * 40_000, "letters" * 30_000, words, "ab " * 50_000, "x" * 65_536, "-" * 65_536,
            *["".join(rng.choices("ab .<>PSM中", k=rng.randint(1, 60))) for _ in range(60)]]


@pytest.mark.parametrize("text", texts()[1:14], ids=range(13))
def test_boundaries(text):
    found = infill.Boundaries.of(text)
    starts = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)] + [len(text)]
    assert found.tokens == len(starts) - 1
    for k in {0, len(starts) - 1, *random.Random(1).choices(range(len(starts)), k=300)}:
        assert found.select(k) == starts[k]


def test_every_kind_of_container_is_used():
    kinds = {type(c) for t in texts()[1:] for c in infill.Boundaries.of(t).containers}
    assert kinds == {infill.Array, infill.Runs, infill.Bitmap}


def plain_version(doc: int | None, text: str) -> tuple:
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_transform_and_restore(spark):
    rows = [*enumerate(texts()), (None, "no id"), (3, "é")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, Form int")
    found = infill.transform(docs)
    found = found.withColumn("restored", infill.restored(found["output"], found["form"])).collect()
    assert sorted(map(repr, ((r.doc_id, *tuple(r)[1:6]) for r in found))) == sorted(repr((i, *plain_version(i, t or ""))) for i, t in rows)
    assert sorted(r.restored for r in found) == sorted(t or "" for _, t in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert infill.transform(docs.limit(0)).count() == 0
