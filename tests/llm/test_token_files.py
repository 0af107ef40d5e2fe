"""Token files read back as written, in any order, and damage that is found."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import pytest

from encore.llm import token_files
from encore.llm.encoders import library_tokenizer, tokenizer_path

NAME = "word_bpe_49k.json"


def test_frames():
    record = token_files.framed(-5, b"\1\0\0\0")
    assert struct.unpack_from("<Q", record)[0] == 14 and len(record) == 8 + 4 + 14 + 4
    large = struct.pack("<3I", 1, 65_536, 7)
    assert token_files.unframed(token_files.framed(2, large)) == (2, large)
    assert token_files.unframed(record) == (-5, b"\1\0\0\0") and token_files.unframed(token_files.framed(None, b"")) == (None, b"")
    for i in range(len(record)):
        damaged = bytearray(record)
        damaged[i] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            token_files.unframed(bytes(damaged))


def test_written_files_are_read_back(spark, scratch):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["one", "two", "é中", "3.5\n"], k=rng.randint(0, 40))), "x") for i in rng.sample(range(-50, 500), 200)]
    rows += [(600, None, "x"), (601, "word " * 200_000, "x"), (None, "no id", "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Start string").repartition(7)
    token_files.write(docs, f"{scratch}/tokens", tokenizer_path(NAME), end_id=1)
    index = token_files.index(spark, f"{scratch}/tokens")
    assert len({r.file for r in index.collect()}) == len(list(Path(f"{scratch}/tokens").glob("*.tokens")))

    expected, start = [], 0
    for doc, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library_tokenizer(tokenizer_path(NAME)).encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc, start, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    found = sorted(((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in token_files.read(index, f"{scratch}/tokens").collect()), key=lambda r: r[1])
    assert found == expected
    some = token_files.read(index.filter("id % 3 = 0"), f"{scratch}/tokens").collect()
    assert sorted(r.start for r in some) == [r[1] for r in expected if r[0] is not None and r[0] % 3 == 0]


def test_no_documents(spark, scratch):
    token_files.write(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", tokenizer_path(NAME), end_id=1)
    assert token_files.read(token_files.index(spark, f"{scratch}/none"), f"{scratch}/none").count() == 0
