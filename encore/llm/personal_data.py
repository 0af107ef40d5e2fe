"""Personal data and secrets in whole texts, with built-in column functions only.

Addresses and numbers of fixed formats are found by their patterns and checks.  Beyond
them, generators with high recall propose spans that may overlap, and boosted trees choose
among them by format (length, digits, capitals) and context (what stands before).  The
trees are trained on examples made by rule and become one column expression, so every text
is read once and nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def whole_run(characters: str) -> str:
    """A run from its first character, or from where the last match ended: no other start can match first."""
    return rf"(?:\G|(?<![{characters}]))[{characters}]++"


# Possessive quantifiers keep the time linear and the stack flat in very long runs.
PATTERNS = {
    "email": whole_run("A-Za-z0-9._%+-") + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": whole_run("0-9") + r"\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to be tried at all.
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
#: Runs of at least 12 characters with a digit.
LONG_RUN = r"(?=[A-Za-z/+_-]*+[0-9])[A-Za-z0-9/+_-]{12,}+"
#: Numbers are at least 9 digits with single separators, 5 to 8 that stand alone, or an area code in brackets and what follows it.
GENERATORS = {
    "secret": rf"(?:\G|(?<![A-Za-z0-9/+_-])){LONG_RUN}",
    "number": r"(?<![0-9])(?:[0-9]{1,3}[\x20.-]?)?\([0-9]{1,5}\)[\x20./-]{0,3}[0-9](?:[\x20./-]?[0-9]){4,}+"
              r"|[0-9](?:[\x20./-]?[0-9]){8,}+|(?<![A-Za-z0-9])[0-9](?:[\x20./-]?[0-9]){4,}+(?![A-Za-z0-9])",
}
KINDS = [*PATTERNS, *GENERATORS]
#: Words that a password or key follows, and what may stand between them and its opening quote.
CREDENTIAL = "(?:password|passwd|pwd|secret|token|credential|auth|api.?key|access.?key|private.?key)"
ASSIGNS = r"[\"'\]>)]{0,2}(?:\s{1,8}is)?\s{0,8}(?:(?<=[\s>])|[=:]>?\s{0,8})"
#: Secrets of any form after such a word: all in quotes, or else up to a space or the end of the sentence.
CREDENTIAL_VALUE = (rf"(?i)(?<=[\s=:>\"'])(?<={CREDENTIAL}{ASSIGNS}[\"']?)"
                    r"(?:(?<=\")(?:[^\"\\\n]|\\.)++(?=\")|(?<=')(?:[^'\\\n]|\\.)++(?=')|[^\s\"'=:](?:[^\s.,;]|[.,;]++(?=[^\s.,;\"']))*+)")

#: Matches of a text that are gone through together.
BLOCK_MATCHES = 256
CONTEXT_CHARS = 24
SECRET_WORDS = rf"(?i){CREDENTIAL}( is)?[^a-z]*$"
NUMBER_WORDS = r"(?i)(social security|ssn|passport|account|iban|phone|\btel|mobile|\bfax|\bcard|tax id)(\W+(number|no))?( is)?[^a-z]*$"
#: Values that only say something about a credential.
STOCK_WORDS = r"(?i)^(none|null|nil|true|false|yes|no|required|optional|missing|invalid|incorrect|expired|string|str|text|bool|int|the|an?|your|my|this|it)$"
#: An area code in brackets; years and issue numbers are no area codes.
AREA_CODE = r"^([0-9]{1,3}[\x20.-]?)?\(0[0-9]*\)|^(1[\x20.-]?)?\([0-9]{2,3}\)"


def in_blocks(items: Column) -> Column:
    """An array as an array of arrays, each of up to ``BLOCK_MATCHES`` items."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK_MATCHES))
    return F.transform(starts, lambda at: F.slice(items, at, F.lit(BLOCK_MATCHES)))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def ending(text: Column) -> Column:
    """The last characters of a text, as many as count as context."""
    return F.substring(text, -CONTEXT_CHARS, CONTEXT_CHARS)


def matches(text: Column, pattern: str, accepted: Callable[[Column, Column], Column], possible: Column) -> Column:
    """``start`` and ``end`` of the matches, in order, whose value and context (what stands before) are accepted.

    Texts without ``possible`` matches are not searched.  Matches are gone through in blocks, so that texts with very many of them do not copy
    what was found so far for every one.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.zip_with(values, F.slice(F.split(text, pattern, -1), 1, F.size(values)),
                       lambda v, b: F.struct(v.alias("value"), F.length(b).alias("gap"), ending(b).alias("before"), ending(v).alias("ending")))
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("passed"), empty.alias("found"))

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + m["gap"]
        end = start + F.length(m["value"])
        more = F.concat(state["found"], F.array(F.struct(start.alias("start"), end.alias("end"))))
        return once(ending(F.concat(state["passed"], m["before"])), lambda before: F.struct(
            end.alias("at"), ending(F.concat(before, m["ending"])).alias("passed"),
            F.when(accepted(m["value"], before), more).otherwise(state["found"]).alias("found")))

    def add_block(state: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(state["at"].alias("at"), state["passed"].alias("passed"), empty.alias("found")), add)
        return once(inner, lambda s: F.struct(s["at"].alias("at"), s["passed"].alias("passed"), F.concat(state["found"], s["found"]).alias("found")))

    spans = F.aggregate(once(found, in_blocks), begin, add_block, lambda s: s["found"])
    return F.when(possible, spans).otherwise(empty)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether the digits pass the check sum: every second one from the right counts double."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(number, -place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1))), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """The checks that a match of a fixed format must pass."""
    if kind == "ip":
        return value.rlike(r"^(0*+(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits(value)).between(16, 19), passes_luhn(digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def features(value: Column, before: Column) -> dict[str, Column]:
    """What the trees see of a span: its format and its context."""
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    size = F.greatest(F.length(value), F.lit(1))
    return {
        "length": F.length(value).cast("double"),
        "digit_share": F.length(digits(value)) / size,
        "capital_share": F.length(F.regexp_replace(value, "[^A-Z]", "")) / size,
        "hexadecimal": flag(value.rlike("^[0-9a-f]+$")),
        "separated": flag(value.rlike("[^0-9A-Za-z]")),
        "secret_word": flag(before.rlike(SECRET_WORDS)),
        "number_word": flag(before.rlike(NUMBER_WORDS)),
        "assigned": flag(before.rlike("[=:]>?[\\s\"']*$")),
        "stock_word": flag(value.rlike(STOCK_WORDS)),
        "call": flag(value.rlike(r"[(\[]\S*[)\]]$")),
        "area_code": flag(value.rlike(AREA_CODE)),
    }


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested tuples (feature, limit, low branch, high branch), and the threshold."""

    trees: list
    weights: list[float]
    threshold: float

    def margin(self, seen: dict[str, Column]) -> Column:
        names = list(seen)

        def column(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, low, high = node
            return F.when(seen[names[feature]] <= limit, column(low)).otherwise(column(high))

        return reduce(lambda a, b: a + b, [F.lit(w) * column(t) for t, w in zip(self.trees, self.weights)])


#: Made-up lines around values that a rule fills in: {h} hexadecimal, {c} capitals and digits, {d} digits, {l} letters.
EXAMPLES = {
    "secret": ['password={h:18}', 'token = "{h:40}"', "{c:20}", "api_key: {h:32}", "secret={c:24}", 'auth token "{c:28}"', "access key {c:20}",
               "account number {d:11}", "passport {d:9}", "phone {d:10}", "ssn: {d:9}",
               "password: {l:6}2", "password={c:8}&3", "password: {l:7}-horse-battery", 'pwd = "{l:9}"', "secret: {l:5}", "the password is {l:6}7", "password {l:5}42!",
               "pwd: {d:4}", "({d:3}) 010-1234", "call ({d:3}) 010-1234", "phone: ({d:3}) 010-1234", "tel (0{d:3}) 12345", "tel {d:3}-0123", "phone: {d:7}", "tel. {d:5}"],
    "plain": ["commit {h:40}", "page {d:12}", "order {d:10}", "checksum {h:32}", "version {d:9}", "isbn {d:13}", "file-{d:12}", "in {d:14} steps",
              "see chapter-{d:3}-of-the-book", "room-{d:2}-and-the-old-hall", "part {h:16}",
              "the password {l:5}", "a secret {l:9}", "token {l:3}", "the password is {l:8}", "auth {l:6}-based", "token {d:1}", "password: {l:0}required", "token = {l:0}None",
              "password = {l:6}()", "token: {l:0}string", "secret = {l:4}(name)", "{d:3}-0123", "on {d:4}-01-15", "in {d:5} steps", "{d:2}(3) 145-167", "(1{d:3}) 123-145"],
}


def examples(spark: SparkSession, each: int = 60) -> DataFrame:
    """``each`` rows of every made-up line: ``before``, ``value``, ``label`` and ``held_out``."""
    out = []
    for label, lines in EXAMPLES.items():
        for number, line in enumerate(lines):
            head, kind, size, tail = re.match(r"(.*?)\{(.):(\d+)\}(.*)", line).groups()
            noise = F.sha2(F.concat_ws("/", F.lit(label), F.lit(number), "id"), 256)
            filled = {"h": noise, "c": F.translate(F.upper(noise), "012345", "GKMQWZ"), "d": F.translate(noise, "abcdef", "012345"),
                      "l": F.translate(noise, "0123456789", "ghijklmnop")}[kind]
            stem = re.search(r"([A-Za-z0-9/+_-]*-|\([01]?)$", head)
            before = head[: stem.start()] if stem else head
            value = F.concat(F.lit(stem[0] if stem else ""), F.substring(filled, 1, int(size)), F.lit(tail.strip('"')))
            out.append(F.struct(F.lit(before).alias("before"), value.alias("value"), F.lit(float(label == "secret")).alias("label")))
    rows = spark.range(0, each, 1, 1).select((F.col("id") % 4 == 0).alias("held_out"), F.explode(F.array(*out)).alias("line"))
    return rows.select("line.*", "held_out")


def as_tuples(lines: list[str]):
    """One tree from Spark's text form of it."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return float(line.split(":")[1])
    feature, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = as_tuples(lines)
    lines.pop(0)  # Else
    return int(feature), float(limit), low, as_tuples(lines)


def train(labelled: DataFrame, false_alarms: float = 0.01) -> SpanModel:
    """Trees from labelled spans, and the lowest threshold whose held-out false alarms stay within the limit."""
    seen = features(F.col("value"), F.col("before"))
    rows = labelled.select("label", "held_out", *[c.alias(n) for n, c in seen.items()])
    table = VectorAssembler(inputCols=list(seen), outputCol="features").transform(rows).cache()
    model: GBTClassificationModel = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1).fit(table.filter("not held_out"))
    trees = [as_tuples(t.toDebugString.splitlines()[1:]) for t in model.trees]
    found = SpanModel(trees, list(model.treeWeights), 0.0)
    held = table.filter("held_out and label = 0").select(found.margin({n: F.col(n) for n in seen}).alias("m"))
    limit = held.agg(F.percentile("m", F.lit(1 - false_alarms))).first()[0]
    table.unpersist()
    return SpanModel(found.trees, found.weights, max(0.0, limit))


def spans(text: Column, model: SpanModel) -> Column:
    """All spans of a text by kind and start: ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Chosen spans may overlap others; those of fixed formats are always there.
    """
    def of_kind(kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    def fixed(kind: str) -> Callable[[Column, Column], Column]:
        return lambda value, before: valid(kind, value)

    def chosen(value: Column, before: Column) -> Column:
        seen = features(value, before)
        return once(F.struct(*[c.alias(n) for n, c in seen.items()]), lambda s: model.margin({n: s[n] for n in seen}) > model.threshold)

    def chosen_once(value: Column, before: Column) -> Column:
        return F.when(value.rlike(f"^{LONG_RUN}$"), False).otherwise(chosen(value, before))  # long runs have their own generator

    numeric = text.rlike("[0-9]")
    found = [of_kind(k, matches(text, p, fixed(k), text.contains(NEEDED[k]) if k in NEEDED else numeric)) for k, p in PATTERNS.items()]
    found += [of_kind(k, matches(text, p, chosen, numeric)) for k, p in GENERATORS.items()]
    found.append(of_kind("secret", matches(text, CREDENTIAL_VALUE, chosen_once, text.rlike(f"(?i){CREDENTIAL}"))))
    return F.concat(*found)


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find(docs: DataFrame, model: SpanModel, text_col: str = "text", into: str = "spans") -> DataFrame:
    """``docs`` with a column ``into``: an array of all spans of the text.

    Null texts count as empty and have none; repeated rows have equal spans; an empty table
    gives no rows; every column of ``docs`` stays, and ``into`` must not be one of them.
    """
    if into.lower() in map(str.lower, docs.columns):
        raise ValueError(f"the table already has a column {into}")
    return docs.withColumn(into, spans(F.coalesce(F.col(text_col), F.lit("")), model))


def redacted(text: Column, found: Column) -> Column:
    """The text with every span, or several that overlap, replaced by the first one's kind in brackets."""
    by_start = F.array_sort(F.transform(found, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def part(of: Column, begin: Column, end: Column) -> Column:
        return F.substring(of, (begin + 1).cast("int"), F.greatest(end - begin, F.lit(0)).cast("int"))

    def add_block(state: Column, block: Column) -> Column:
        begin = state["at"]
        region = part(text, begin, F.array_max(F.transform(block, lambda s: -s["back"])))

        def within(piece: Column) -> Column:
            def add(inner: Column, s: Column) -> Column:
                plain = part(piece, inner["at"] - begin, s["start"] - begin)
                mark = F.when(s["start"] >= inner["at"], F.concat(plain, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
                return F.struct(F.greatest(inner["at"], -s["back"]).alias("at"), F.concat(inner["out"], mark).alias("out"))

            return F.aggregate(block, F.struct(begin.alias("at"), F.lit("").alias("out")), add)

        return once(once(region, within), lambda s: F.struct(s["at"].alias("at"), F.concat(state["out"], s["out"]).alias("out")))

    rest = lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    return F.when(F.size(found) > 0, F.aggregate(once(by_start, in_blocks), start, add_block, rest)).otherwise(text)
