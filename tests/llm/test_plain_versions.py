"""Queries over random documents and pages against plain versions of what they count, link and match.

All addresses, numbers and URLs are made up at random for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash

from encore.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def random_texts(rng: random.Random) -> list[str | None]:
    def digits(n):
        return "".join(rng.choice("0123456789") for _ in range(n))

    def piece():
        return rng.choice([
            digits(rng.randint(1, 4)), ".".join(str(rng.randint(0, 300)) for _ in range(rng.randint(3, 6))), digits(rng.randint(14, 21)),
            "-".join(digits(4) for _ in range(4)), f"+{digits(rng.randint(1, 3))} ({digits(3)}) {digits(rng.randint(2, 9))}", "+", "@", ".", "a.b%c+d", "a@b.c", "x@y", "é中😀",
            "#", "the", "The", "a\tb", "<|>", "\n", "\n\n", "one two three", " ", "\x1c"])

    texts = ["".join(piece() + rng.choice(["", " ", " ", "\n"]) for _ in range(rng.randint(0, 120))) for _ in range(250)]
    long = [" ".join(rng.choice(["a", "b", "Of", "of", f"w{rng.randrange(400)}"]) for _ in range(rng.randint(40, 200))) for _ in range(40)]
    close = [t + rng.choice(["", " end", "\n"]) for t in long for _ in range(3)]
    return [None, "", *texts, *texts[:30], *long, *close]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = list(enumerate(random_texts(random.Random(11))))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    return folder, {i: t or "" for i, t in rows}


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(pattern, text) if fits(m[0])] for kind, (pattern, fits) in kinds.items()}


def test_fixed_formats_of_personal_data(spark, corpus):
    folder, texts = corpus
    total = 0
    for r in queries.document_personal_data(spark, folder).collect():
        spans = base_spans(texts[r.doc_id])
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(len(s) for s in spans.values()), texts[r.doc_id]
        written = ",".join(f"{kind}:{a}:{b}" for kind, found in spans.items() for a, b in found)
        assert r.base_sha256 == hashlib.sha256(written.encode()).hexdigest()
        total += sum(len(s) > 0 for s in spans.values())
    assert total > 200


def test_copies(spark, corpus):
    folder, texts = corpus
    groups: dict[str, list[int]] = {}
    for i, text in texts.items():
        groups.setdefault(text, []).append(i)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in queries.document_copies(spark, folder).collect()}
    assert found == {i: (max(groups[t]), len(groups[t]), i == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts.items()}


def fingerprint(text: str) -> int:
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, corpus):
    folder, texts = corpus
    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for i in texts:
            least = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2)
            changed |= least < group[i]
            group[i] = min(group[i], least)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.document_near_copies(spark, folder).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    assert len(set(group.values())) < len(texts) - 60


def test_quality_counts(spark, corpus):
    folder, texts = corpus
    for r in queries.document_quality(spark, folder).collect():
        text, lines, repeated = texts[r.doc_id], set(), 0
        for line in text.split("\n"):
            repeated += bool(WORD.search(line)) and line in lines
            lines.add(line)
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(twice))
        assert r.base_failed == (len(words) < 50 or 100 * len(twice) > 50 * len(words)) and not (r.base_failed and r.kept)


def test_url_parts_and_rules(spark, scratch):
    rng = random.Random(12)
    parts = ["http", "https", "://", "://", "/", "?", "#", "org", "Example.ORG", "example.org", "a.", "badexample.org", "com", "x.com", "/es/", "/en/1", "/en/", "/fr/", "/de/", ":80", "é"]
    urls = [None, "", "no scheme", *("http://" * rng.randint(0, 1) + "".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(3000))]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    ruled = 0
    for r in queries.page_verdicts(spark, scratch).collect():
        url = urls[r.page_id] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", rest).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        fitting = [rule for rule in rules if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])]
        rule = max(fitting, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule), url
        assert r.verdict == rules[rule] if rule else r.verdict in ("allow", "block")
        ruled += rule is not None
    assert ruled > 100
