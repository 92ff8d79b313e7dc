"""Finding personal data: fixed patterns, and boosted trees over what looks alike."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.batches import pieces, read, with_text, written
from chainlens.session import ship_package, work_dir

#: Fixed patterns exist for all but secrets: access tokens, keys and the like.
KINDS = ("email", "ip", "card", "phone", "secret")
SECRET = 4
#: Thresholds are multiples of one part in so many.
CHANCES = 10_000
#: Share of accepted candidates that must be right when a threshold is set.
PRECISION = 0.99

# An address or number is only tried where its first run of characters starts, so that long runs take no longer than others.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_EMAIL_RUN = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MAIL_RUN = re.compile(r"[A-Za-z0-9._%+@-]+\Z"), re.compile(r"[A-Za-z0-9._%+@-]+")

#: What may be personal data: anything around an @ sign, and digits with any separators.
_AROUND_AT = re.compile(r"[^\s@<>\"']{1,64}\s?(?:@|\(at\)|\[at\])\s?[^\s@<>\"']{2,64}", re.ASCII | re.I)
_DIGITS = re.compile(r"[+(]?[0-9](?:[ ().\-/]{0,2}[0-9]){7,22}")
#: Long runs of letters and digits may be secrets; a telling name in front confirms them.
_RUN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+={0,2}")
_NAMED = re.compile(r"(?:token|secret|password|passwd|pwd|api[ _-]?key|access[ _-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?\Z", re.I)
#: Unconfirmed candidates in these forms may be right, so they do not count as wrong ones.
_UNSURE = re.compile(r"(?:00[0-9]{1,3} )?(?:\([0-9]{3}\) |[0-9]{3}[ -])[0-9]{3}[ -][0-9]{4}|.*[(\[]at[)\]].*", re.I)
FEATURES = ["length", "digits", "groups", "first_group", "last_group", "longest_group", "spaces", "dots", "dashes", "brackets", "slashes",
            "letters", "after_letter", "before_letter", "at_line_start", "number_near", "assigned", "quoted", "kind"]


def _luhn(digits: str) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything the fixed patterns accept, by kind and start."""
    found, at, done = [], text.find("@"), 0
    while at >= 0:  # an address lies within a run of the characters it may have
        start = at
        while start > done and _MAIL_RUN[1].match(text[start - 1]):
            start -= 1
        end = _MAIL_RUN[1].match(text, at).end()
        # right behind an address another one may start within a run
        while m := _EMAIL.match(text, start, end) or _EMAIL_RUN.search(text, start, end):
            found.append((0, *m.span()))
            start = m.end()
        done, at = end, text.find("@", end)
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 16, 19), (3, _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


def _kind(text: str) -> int:
    """What a candidate with an @ sign or many digits would be."""
    if not text[-1].isdigit() or re.search(r"@|at[)\]]", text, re.I):
        return 0
    digits = sum(c.isdigit() for c in text)
    return 2 if digits >= 16 else 1 if re.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", text) else 3


def candidates(text: str) -> list[tuple[int, int, int, list[float]]]:
    """(kind, start, end, features) of all that may be personal data; spans may overlap.

    Features describe form and surroundings, not the checks of the fixed patterns or the names of secrets.
    """
    found = [(_kind(m[0]), m) for m in _DIGITS.finditer(text)]
    if "@" in text or "(at)" in text or "[at]" in text:
        found += [(_kind(m[0]), m) for m in _AROUND_AT.finditer(text)]
    found += [(SECRET, m) for m in _RUN.finditer(text) if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])]
    out = []
    for kind, m in found:
        start, end, body = m.start(), m.end(), m[0]
        groups = [len(g) for g in re.findall(r"[0-9]+", body)] or [0]
        before, after = text[max(0, start - 12) : start], text[end : end + 12]
        sign = before.rstrip("\"' ")
        out.append((kind, start, end, [float(x) for x in (
            len(body), sum(groups), len(groups), groups[0], groups[-1], max(groups), body.count(" "), body.count("."), body.count("-"), body.count("(") + body.count(")"), body.count("/"),
            sum(c.isalpha() for c in body), after[:1].isalnum(), before[-1:].isalnum(), start == 0 or before[-1] == "\n", any(c.isdigit() for c in before + after),
            sign[-1:] in ("=", ":"), before[-1:] in ("'", '"'), kind)]))
    return out


def _rewritten(kind: int, start: int, body: str) -> str | None:
    """A confirmed span in a form that the fixed patterns miss; its place chooses among the forms."""
    digits = re.sub(r"[^0-9]", "", body)
    if kind == 0:
        return body.replace("@", ("(at)", " [at] ", " (at) ")[start % 3])
    if kind == 2:
        return (".", "  ", " - ")[start % 3].join(digits[i : i + 4] for i in range(0, len(digits), 4))
    if kind == 3 and len(digits) > 9:
        area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
        return (f"({area}) {office}-{line}", f"{area}-{office}-{line}", f"00{digits[:-10]} {area} {office} {line}")[start % 3]
    return None


def examples(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, list[float], float, bool]]:
    """Candidates of a text with a label and whether they only serve training.

    The fixed patterns and the names of secrets confirm candidates. Confirmed ones also appear rewritten: addresses
    and numbers in forms that the patterns miss, as right ones; secrets without name, sign and quotes, as wrong ones,
    since such runs in prose are checksums and item numbers. The label is -1 where nothing tells right from wrong:
    numbers and addresses in one of those forms, and unnamed runs behind a sign or quote.
    """
    places = [([s[1] for s in spans if s[0] == k], [s[2] for s in spans if s[0] == k]) for k in range(SECRET)]

    def meets(start: int, end: int, kind: int) -> bool:
        starts, ends = places[kind]
        i = bisect_right(ends, start)
        return i < len(starts) and starts[i] < end

    out, changed = [], []
    for kind, start, end, features in candidates(text):
        if kind == SECRET:
            named = _NAMED.search(text[max(0, start - 24) : start])
            right = 1.0 if named else -1.0 if max(features[-3:-1]) else 0.0
            if named:
                changed.append((kind, max(0, start - 24) + named.start(), end, text[start:end], 0.0))
        else:
            right = 1.0 if meets(start, end, kind) else -1.0 if _UNSURE.fullmatch(text, start, end) else 0.0
        out.append((kind, start, end, features, right, any(meets(start, end, k) for k in range(SECRET))))
    changed += [(kind, start, end, _rewritten(kind, start, text[start:end]), 1.0) for kind, start, end in spans]
    for kind, start, end, body, label in changed:
        if body:
            lead = text[max(0, start - 12) : start]
            around = candidates(lead + body + text[end : end + 12])
            out += [(*c, label, True) for c in around if c[0] == kind and c[1] < len(lead) + len(body) and len(lead) < c[2]]
    return out


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document: ``base`` from fixed patterns, ``more`` from boosted trees.

    Generators propose every span that may be personal data. Trees learn from form and
    context which of them are right (see ``examples``), and then also accept spans that the fixed
    patterns miss, secrets among them, above a threshold for each kind that held-back candidates calibrate. Every
    labelled candidate takes part: those of one half of the rows train, the others calibrate. Spans are
    (kind number in ``KINDS``, start, end) in code points. NULL texts are empty; every input row
    gives a row. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "personal-data")
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.list_(pa.int32()))
    found = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("label", pa.float64()), ("known", pa.bool_()), ("features", pa.list_(pa.float64()))]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            fixed, maybe = [], []
            for text in piece.column("text").to_pylist():
                spans = fixed_spans(text)
                fixed.append(spans)
                maybe.append([dict(zip(("kind", "start", "end", "features", "label", "known"), c)) for c in examples(text, spans)])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(fixed, span), pa.array(maybe, found)], names=["doc_id", "base", "maybe"])

    rows = with_text(docs.select("doc_id", "text")).mapInArrow(scan, f"doc_id {kind}, base array<array<int>>, maybe array<struct<kind:int,start:int,end:int,label:double,known:boolean,features:array<double>>>")
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), f"{folder}/spans")
    each = rows.select("row", F.explode("maybe").alias("c")).select("row", "c.*").select("*", *(F.col("features")[i].alias(f) for i, f in enumerate(FEATURES) if f != "kind"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="vector")
    # candidates that look the same are one example that weighs as much as all of them
    trains = (F.pmod(F.xxhash64("row"), F.lit(2)) == 0).alias("trains")
    labelled = each.where("label >= 0").groupBy(trains, "label", *FEATURES).agg(F.count("*").cast("double").alias("weight"))
    chosen = vectors.transform(written(labelled, f"{folder}/examples"))
    half = chosen.where("trains")
    none = rows.select("row", F.array().cast("array<array<int>>").alias("more")).limit(0)
    if half.select("label").distinct().count() == 2:
        model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=20, maxDepth=4, stepSize=0.3, seed=1).fit(half)
        odds = lambda df: model.transform(df).withColumn("chance", F.floor(vector_to_array("probability")[1] * CHANCES))
        held = odds(chosen.where("not trains")).groupBy("kind", "chance").agg(F.sum("weight").alias("total"), F.sum(F.col("label") * F.col("weight")).alias("right"))
        bars = dict.fromkeys(range(len(KINDS)), 2 * CHANCES)
        right, total = [0.0] * len(KINDS), [0.0] * len(KINDS)
        for c in sorted(held.collect(), key=lambda c: -c.chance):
            right[c.kind] += c.right
            total[c.kind] += c.total
            if right[c.kind] >= PRECISION * total[c.kind]:
                bars[c.kind] = max(CHANCES // 2, c.chance)
        bar = F.element_at(F.create_map(*(F.lit(x) for pair in bars.items() for x in pair)), F.col("kind"))
        none = odds(vectors.transform(each.where("not known"))).where(F.col("chance") >= bar).groupBy("row").agg(F.collect_list(F.array("kind", "start", "end")).alias("more"))
    return rows.join(none, "row", "left").select("doc_id", "base", F.coalesce("more", F.array().cast("array<array<int>>")).alias("more"))


def _listed(spans):
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(name, s[0]), s[1], s[2])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(read(spark, root, "documents"))
    kinds = F.transform("base", lambda s: s[0])
    counts = ((F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS[:SECRET]))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "more")).alias("spans"))
