"""Language of web pages by fusing text, declared language, address and host."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.batches import pieces, read, spread_sample, utf8, with_text, written
from chainlens.session import ship_package, work_dir

#: Texts of known language that train the text model, about.
SAMPLE = 10_000
#: Byte trigrams are counted by this many hash values.
BUCKETS = 1 << 16
#: Neighbouring trigrams tell much the same: each counts as this share of a piece of evidence.
TEMPER = 0.1
#: Pages that a broader group counts as when it smooths a narrower one.
WEIGHT = 5.0

_OPENS = re.compile(r"<!--|<(script|style|nav|noscript)\b", re.I)
_CLOSES = {"": re.compile("-->")} | {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "nav", "noscript")}
_TAG = re.compile(r"<[^>]*>")
_SPACE = re.compile(r"\s+")


def visible_text(html: str) -> str:
    """The text of a page without markup, comments and hidden parts, in one pass; what is never closed stays text."""
    shown, at, start, unclosed = [], 0, 0, set()
    while opened := _OPENS.search(html, at):
        kind = (opened[1] or "").lower()
        closed = None if kind in unclosed else _CLOSES[kind].search(html, opened.end())
        if closed:
            shown.append(html[start : opened.start()])
            at = start = closed.end()
        else:
            unclosed.add(kind)
            at = opened.start() + 1
    text = " ".join([*shown, html[start:]])
    last = text.rfind(">") + 1
    return _SPACE.sub(" ", _TAG.sub(" ", text[:last]) + text[last:])


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams and the text of each."""
    data, at = utf8(column)
    b = data.astype(np.uint32) | np.where((data > 64) & (data < 91), 32, 0).astype(np.uint32)
    code = (b[:-2] * 0x9E3779B1 ^ b[1:-1] * 0x85EBCA77 ^ b[2:] * 0xC2B2AE3D) if len(b) > 2 else b[:0]
    code = (code ^ code >> np.uint32(15)) & (BUCKETS - 1)
    row = np.repeat(np.arange(len(column)), np.diff(at))[: len(code)]
    same = at[row + 1] - np.arange(len(code)) > 2
    return code[same].astype(np.int64), row[same]


def text_model(texts: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of every trigram bucket in each, from about ``sample`` rows (doc_id, text, lang) spread over all languages."""
    chosen = spread_sample(texts.select("doc_id", "lang"), "lang", sample)
    known = with_text(texts.select("doc_id", "text")).join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for piece in pieces(batches):
            code, row = _trigrams(piece.column("text"))
            names = np.array(piece.column("lang").to_pylist(), object)
            for name in set(names):
                sums[name] = sums.get(name, 0) + np.bincount(code[(names == name)[row]], minlength=BUCKETS)
        for name, n in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "counts": [n.astype("<i8").tobytes()]})

    totals: dict[str, np.ndarray] = {}
    counted = written(known.mapInArrow(count, "lang string, counts binary"), work_dir(texts.sparkSession, "language-sample"))
    for r in counted.coalesce(4).toLocalIterator():
        totals[r.lang] = totals.get(r.lang, 0) + np.frombuffer(r.counts, "<i8")
    languages = sorted(totals)
    counts = np.array([totals[x] for x in languages]).reshape(-1, BUCKETS) + 0.5
    return languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)


def _normal(scores: list[Column]) -> list[Column]:
    """Probabilities from log scores."""
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    powers = [F.exp(s - top) for s in scores]
    return [p / reduce(lambda a, b: a + b, powers) for p in powers]


def page_languages(pages: DataFrame, texts: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The most probable language of every page.

    The text gives a likelihood for each language. How well the markup's declared language
    and the address's last part tell languages apart is learnt from all pages: each page
    spreads over the languages as its text suggests, and grouped sums give the chance of every
    declaration and suffix in each language. Pages of one host share a prior, smoothed by its
    domain and that by all pages; a page's own text does not count towards its own prior.

    ``pages`` has page_id, url and html, ``texts`` doc_id, text and lang. Returns page_id, declared,
    text_lang, lang and probability. NULL html is an empty text, which all else decides; a page without
    declaration or host belongs to the group of such pages. Every input row gives a row; without any
    known text, lang is NULL. Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    languages, table = text_model(texts, sample)
    kind = pages.schema["page_id"].dataType.simpleString()
    if not languages:
        return pages.select("page_id", *(F.lit(None).cast("string").alias(c) for c in ("declared", "text_lang", "lang")), F.lit(None).cast("double").alias("probability"))
    model = spark.sparkContext.broadcast(table)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]{2,3})", 1))
    rows = pages.select("page_id", host.alias("host"), F.coalesce(declared, F.lit("")).alias("declared"), F.coalesce("html", F.lit("")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            text = pa.array([visible_text(x) for x in piece.column("text").to_pylist()], pa.string())
            code, row = _trigrams(text)
            sums = [pa.array(np.bincount(row, own[code], len(piece)) * TEMPER) for own in model.value]
            yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("host"), piece.column("declared"), *sums], names=["page_id", "host", "declared", *(f"t{i}" for i in range(len(sums)))])

    n = range(len(languages))
    scored = rows.mapInArrow(score, f"page_id {kind}, host string, declared string, {', '.join(f't{i} double' for i in n)}")
    domain = F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)
    scored = scored.select("*", *(p.alias(f"q{i}") for i, p in zip(n, _normal([F.col(f"t{i}") for i in n]))), domain.alias("domain"), F.substring_index("host", ".", -1).alias("suffix"))
    scored = written(scored, f"{work_dir(spark, 'page-languages')}/scored")

    def sums(name: str) -> DataFrame:
        return scored.groupBy(name).agg(*(F.sum(f"q{i}").alias(f"{name}{i}") for i in n))

    total = scored.agg(*(F.coalesce(F.sum(f"q{i}"), F.lit(0.0)) for i in n)).first()
    overall = [(x + 1) / (sum(total) + len(languages)) for x in total]
    out = scored
    for name in ("declared", "suffix", "domain", "host"):
        out = out.join(sums(name), name)
    fused = []
    less = lambda name, i: F.greatest(F.col(f"{name}{i}") - F.col(f"q{i}"), F.lit(0.0))
    size = {name: reduce(lambda a, b: a + b, (less(name, i) for i in n)) for name in ("domain", "host")}
    for i in n:
        # the chance of this declaration and suffix among pages of the language
        told = sum((F.log((less(name, i) + 0.5) / (total[i] + 1)) for name in ("declared", "suffix")), F.lit(0.0))
        broad = (less("domain", i) + WEIGHT * overall[i]) / (size["domain"] + WEIGHT)
        prior = (less("host", i) + WEIGHT * broad) / (size["host"] + WEIGHT)
        fused.append(F.col(f"t{i}") + told + F.log(prior))
    out = out.select("page_id", "declared", *(f"t{i}" for i in n), *(p.alias(f"p{i}") for i, p in zip(n, _normal(fused))))
    best = lambda c: F.array_max(F.array(*(F.struct(F.col(f"{c}{i}").alias("x"), F.lit(x).alias("lang")) for i, x in zip(n, languages))))
    return out.select("page_id", F.nullif("declared", F.lit("")).alias("declared"), best("t")["lang"].alias("text_lang"), best("p")["lang"].alias("lang"), best("p")["x"].alias("probability"))


def languages_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every page, learning text from the documents of known language."""
    return page_languages(read(spark, root, "pages"), read(spark, root, "documents"))
