"""Corpus operators against plain versions of themselves, on small made-up rows.

``ODD`` holds nulls, empty and white-space texts, repeated rows, ties and a long text, beside
columns whose names the operators use themselves.  Addresses, numbers and tokens in it are
made up for the tests.
"""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from encore.llm import bpe, exact_copies, language, packing, personal_data, quality, queries, repeats, simhash, token_counts, url_filter
from encore.llm.components import components
from encore.llm.encoders import encoder, library_tokenizer, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, quality int, spans string, id int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(words))


TEXTS = [prose(1, 120), prose(1, 120), prose(2, 300), "", None, None, " \n\t ", prose(3, 60) + "\n" + prose(2, 200)[:700],
         "It's a+b.c@mail.example 10.0.0.1, 300.1.1.1 +1 (555) 010-9999 card 4111 1111 1111 1111 é中 " + prose(4, 70),
         "ab " * 900, "x" * 3000, prose(5, 30_000), "<|endoftext|> a  b \n c", 'token = "' + "0123456789abcdef" * 2 + '" ' + prose(6, 80)]
ODD = [(i, t, ["en", None][i % 2], None, None, None, None, None, None) for i, t in enumerate(TEXTS)]
ODD += [ODD[2], (None, "no id", None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


def texts() -> list[str]:
    return [r[1] or "" for r in ODD]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoders_give_the_librarys_ids(name):
    path = tokenizer_path(name)
    rng = random.Random(1)
    mixed = ["".join(rng.choices("abcXYZéßñΣλ中😀0123456789.,;:!?'\"-_()<|>\n\t  ́", k=rng.randint(0, 40))) for _ in range(500)]
    for text in texts() + mixed:
        expected = np.array(library_tokenizer(path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder(path).ids(text) == expected, text[:80]


def test_byte_pairs_round_trip(odd):
    path = tokenizer_path("byte_bpe_50k.json")
    rows = bpe.code_documents(odd, path).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = dict((o[0], o[1] or "") for o in ODD)[r.doc_id]
        assert r.decoded == text and bytes(r.ids) == encoder(path).ids(text)


def test_token_counts(odd):
    path = tokenizer_path("byte_bpe_50k.json")
    found = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd, path).collect())
    assert found == Counter((r[0], len((r[1] or "").encode()), len(encoder(path).ids(r[1] or "")) // 4) for r in ODD)


def test_packing_keeps_every_id_once(odd):
    path = tokenizer_path("word_bpe_49k.json")
    rows = packing.pack(odd.filter("doc_id != 2"), path, end_id=1, window=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc, text in {r[0]: r[1] for r in ODD if r[0] not in (2, None)}.items():
        assert b"".join(ids for _, ids in sorted(by_doc[doc])) == encoder(path).ids(text or "") + np.array([1], "<u4").tobytes()
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at & (at - 1) == 0 or 256 - 8 <= at <= 256


def test_repeats_match_all_windows(odd):
    window = 60
    data = [t.encode() for t in texts()]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    kept = {r.key: bytes(r.kept) for r in repeats.without_repeats(odd, window).collect()}
    rows = repeats.keyed(odd, "doc_id", "text").collect()
    assert len(rows) == len(ODD)
    for r in rows:
        d = bytes(r.data)
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        assert kept.get(r.key, d) == bytes(b for b, g in zip(d, gone) if not g)


def test_exact_copies(odd):
    rows = exact_copies.exact_copies(odd).collect()
    assert len(rows) == len(ODD)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
    assert found[0] == (1, 2, False) and found[1] == (1, 2, True)
    assert found[3] == (5, 3, False) and found[5] == (5, 3, True)
    assert found[2] == (2, 2, True) and found[None] == (None, 1, True)


def test_near_copies_link_all_pairs_within_two_bits(spark):
    rng = random.Random(2)
    fps = [0]
    for _ in range(60):  # a crowd around one value, and pairs around others
        fps.append(0xABCDEF0123456789 ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
        fps.append(rng.getrandbits(64))
        fps.append(fps[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    fps = sorted({f - (1 << 64) if f >> 63 else f for f in fps})
    parent = {f: f for f in fps}

    def root(f):
        while parent[f] != f:
            f = parent[f]
        return f

    for a in fps:
        for b in fps:
            if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = components(simhash.links(spark.createDataFrame([(f,) for f in fps], "fp long"))).collect()
    assert {r.node: r.component for r in found} == {f: root(f) for f in fps if sum(root(g) == root(f) for g in fps) > 1}


def test_fingerprints_of_odd_rows(odd):
    found = {r.doc_id: r for r in simhash.near_copies(odd).collect()}
    assert found[3].fingerprint == "0" * 16 and found[6].component_id == found[3].component_id == 3
    assert found[1].component_id == 0


def test_quality_counts_match_plain_ones(odd):
    for r in quality.judge(odd.drop("quality")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        twice = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
        assert q.base_failed == (len(words) < 50 or 100 * len(twice) > 50 * len(words))
        assert not (q.base_failed and q.kept)


def test_longest_repeats_match_plain_search():
    rng = random.Random(3)
    for _ in range(100):
        words = [rng.randrange(3) for _ in range(rng.randint(1, 40))]
        found = quality.longest_repeats(np.array([*words, 9]))
        for i in range(len(words)):
            lengths = [n for n in range(1, len(words) - i + 1) if any(words[j : j + n] == words[i : i + n] for j in range(len(words) - n + 1) if j != i)]
            assert found[i] == max(lengths, default=0)


def test_result_names_clash_whatever_their_case(spark):
    docs = spark.createDataFrame([(1, "a", "b", "c")], "doc_id long, text string, Quality string, Spans string")
    with pytest.raises(ValueError, match="already has a column"):
        quality.judge(docs)
    with pytest.raises(ValueError, match="already has a column"):
        personal_data.find(docs, None, into="spans")


def test_long_runs_are_measured_in_little_memory():
    passage = np.random.default_rng(4).permutation(5000)
    found = quality.longest_repeats(np.concatenate([passage, [6000], passage, [7000]]))
    assert found.tolist() == [*range(5000, 0, -1), 0, *range(5000, 0, -1), 0]
    equal = np.append(np.zeros(1_000_000, np.int64), 1)
    tracemalloc.start()
    found = quality.longest_repeats(equal)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[:-2].tolist() == [999_999, *range(999_999, 1, -1)] and found[-1] == 0
    assert peak < 150 * len(equal)


def test_personal_data_spans_and_redaction(spark, odd):
    model = personal_data.train(personal_data.examples(spark))
    rows = personal_data.find(odd.drop("spans"), model).withColumn("clean", personal_data.redacted(F.col("text"), F.col("spans"))).collect()
    found = {r.doc_id: r for r in rows}
    assert [found[8].text[s.start : s.end] for s in found[8].spans][:4] == ["a+b.c@mail.example", "10.0.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert "[EMAIL] [IP], 300.1.1.1 [PHONE] card [CARD] é中" in found[8].clean
    assert 'token = "[SECRET]"' in found[13].clean
    assert found[11].clean == found[11].text and found[4].clean is None


def cleaned(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = personal_data.find(docs, personal_data.train(personal_data.examples(spark)))
    return [r.clean for r in found.orderBy("doc_id").select(personal_data.redacted(F.col("text"), F.col("spans")).alias("clean")).collect()]


def test_short_credentials_and_phone_numbers(spark):
    clean = {  # credentials and numbers are made up for the test
        "password: hunter2": "password: [SECRET]", "password=Tr0ub4dor&3": "password=[SECRET]", "password: correct-horse-battery": "password: [SECRET]",
        '{"password": "two words", "n": "x"}': '{"password": "[SECRET]", "n": "x"}', "call (555) 010-1234 now": "call [NUMBER] now", "tel 555-0123": "tel [NUMBER]",
    }
    plain = ["the password reset page", "a secret garden", "password: required", "on 2024-01-15 there", "vol. 12(3) 145-167", "hotel 1234567"]
    assert cleaned(spark, [*clean, *plain]) == [*clean.values(), *plain]


def test_context_reaches_over_earlier_matches(spark):
    clean = {  # credentials and numbers are made up for the test
        "my password is hunter2, ok": "my password is [SECRET], ok", "phone 0123456789, 0987654321": "phone [NUMBER], [NUMBER]",
    }
    assert cleaned(spark, clean) == list(clean.values())
    assert cleaned(spark, ['OAUTH2_CLIENT_SECRET="0123456789abcdef01"'])[0].endswith('="[SECRET]"')


def test_personal_data_in_texts_with_very_many_matches(spark, scratch):
    line = "é {} 12, 345 a{}@mail.example; "  # made up for the test
    text = "".join(line.format(i, i) for i in range(20_000))
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{scratch}/many")
    found = personal_data.find(spark.read.parquet(f"{scratch}/many"), personal_data.train(personal_data.examples(spark)))
    row = found.select("spans", personal_data.redacted(F.col("text"), F.col("spans")).alias("clean")).first()
    pattern = re.compile(r"a[0-9]+@mail\.example")
    assert [(s.start, s.end) for s in row.spans] == [m.span() for m in pattern.finditer(text)]
    assert row.clean == pattern.sub("[EMAIL]", text)


def test_languages_on_held_out_texts(spark):
    sounds = {"aa": "aeiounrt", "bb": "xyzkwqvj", "cc": "bcdfglmp"}
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=5)) for _ in range(20)), lang) for i, lang in enumerate(list(sounds) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", "aa"), (902, "xyz", None)], "doc_id long, text string, lang string")
    model = language.learn(docs.filter("doc_id % 3 != doc_id % 4 or doc_id >= 900"))
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows]) > 0.98
    assert found[900].lang_pred == found[901].lang_pred == "und" and found[902].lang_pred == "bb"


def test_languages_of_many_copies(spark):
    rows = [("aa", "aeio unrt aeio")] * 3000 + [("bb", f"xyzk wqvj {'xyzkwqvj'[i % 8] * 3}") for i in range(3000)]
    model = language.learn(spark.createDataFrame(rows, "lang string, text string"), per_language=1)
    assert [model.predict(t)[0] for t in ("aeio unrt", "xyzk wqvj")] == ["aa", "bb"]
    once = language.learn(spark.createDataFrame(sorted(set(rows)), "lang string, text string"), per_language=1)
    assert (model.masks == once.masks).all()


def test_more_languages_than_bits_of_a_word(spark):
    words = {f"l{i:03}": "".join(chr(0x4E00 + 10 * i + k) for k in range(8)) for i in range(130)}
    model = language.learn(spark.createDataFrame(list(words.items()), "lang string, text string"))
    assert {lang: model.predict(text)[0] for lang, text in words.items()} == {lang: lang for lang in words}


def test_url_rules_and_classifier(spark):
    urls = {"http://a.example.org/es/1": "block", "http://example.org/en/1#x": "block", "https://EXAMPLE.org/en/2": "allow", "http://w.com/fr/": "allow",
            "http://w.com/de/5?q": "block", "http://free-casino-slots.example.net/win": "block", "http://school.example.net/lessons": "allow", "nothing": None, None: None}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_filter.judge(pages, queries.URL_RULES, url_filter.train(url_filter.labelled_urls(spark))).collect()
    for r in rows:
        expected = list(urls.values())[r.page_id]
        assert r.verdict == (expected or r.verdict)
    assert {(r.host, r.path, r.rule) for r in rows if r.page_id >= 7} == {("", "", None)}


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_pipeline_stages_take_odd_rows(spark, scratch, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        if name != "packing":
            assert result.columns == docs.columns
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        counts.append(docs.count())
    if rows:
        assert counts[0] > counts[1] >= counts[2] == counts[3] > 0


@pytest.mark.parametrize("query", [queries.document_copies, queries.document_quality, queries.document_token_counts, queries.document_repeats,
                                   queries.document_near_copies, queries.document_personal_data, queries.document_byte_pairs, queries.document_languages,
                                   queries.document_infills, queries.document_token_files])
def test_queries_return_every_document(spark, sf0001, query):
    docs = queries.documents(spark, sf0001).count()
    rows = query(spark, sf0001)
    assert rows.select("doc_id").distinct().count() == rows.count() == docs
