"""Quality rules from how well public vocabularies cut a text into tokens."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import rolling
from chainlens.llm.batches import pieces, read, utf8, with_text, word_bounds, written
from chainlens.operators.broadcast import checked_broadcast
from chainlens.session import ship_package, work_dir

#: Different words whose tokens a worker remembers for each vocabulary.
MEMORY = 250_000
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Half width of a rejection band in robust standard deviations, and at least this much for each measure.
DEVIATIONS = 5.0
LEAST_BAND = {"chars_per_token": 0.25, "fallback_share": 0.05, "entropy": 0.5}

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Words:
    """Token ids of single words as 16-bit integers, remembered."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode, self.known, self.before = encode, {}, {}

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        if len(self.known) > MEMORY:
            self.known, self.before = {}, self.known
        known, before = self.known, self.before
        new = {w for words in texts for w in words if w not in known}
        known.update((w, before[w]) for w in new if w in before)
        new = [w for w in new if w not in known]
        known.update(zip(new, (np.array(x, "<u2").tobytes() for x in self.encode(new))))
        return [b"".join(map(known.__getitem__, words)) for words in texts]


@lru_cache(maxsize=1)
def _vocabularies(folder: str) -> tuple[Words, Words]:
    """A byte-level vocabulary, and one that falls back to bytes for what it lacks."""
    import tiktoken
    from sentencepiece import SentencePieceProcessor

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    level = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    piece = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    return (Words(lambda new: [level.encode_ordinary(f" {w}") for w in new]),
            Words(lambda new: piece.encode(new, num_threads=1) if new else []))


def _entropy(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Entropy in bits of each text's token ids, given end to end."""
    row = np.repeat(np.arange(len(sizes)), sizes)
    pair, times = np.unique(row << 16 | ids, return_counts=True)
    part = np.bincount(pair >> 16, times * np.log2(times), len(sizes))
    return np.where(sizes > 0, np.log2(np.maximum(sizes, 1)) - part / np.maximum(sizes, 1), 0.0)


def _again(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: how often it stands in its row, and whether it is the first there."""
    _, first, which, times = np.unique(hashes ^ rolling.mixed(rows.astype(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True, return_counts=True)
    lead = np.zeros(len(hashes), bool)
    lead[first] = True
    return times[which], lead


def text_measures(column: pa.Array) -> dict[str, np.ndarray]:
    """Counts of words, their code points, symbols, repeated lines and words in repeated three-word runs."""
    data, at = utf8(column)
    n = len(column)
    starts, ends, firsts = word_bounds(data, at)
    sums = rolling.prefix_sums(rolling.BYTE_VALUES[data])
    words = np.diff(firsts)
    points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    length = np.r_[0, np.cumsum(points[ends] - points[starts])]
    symbols = np.r_[0, np.cumsum(_SYMBOL[data])]

    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.r_[at[:-1], breaks + 1])
    begin = begin[begin < len(data)]
    stop = np.minimum(np.r_[begin[1:], len(data)], len(data))
    stop = stop - (data[stop - 1] == 10)
    full = np.searchsorted(starts, begin) < np.searchsorted(starts, stop)
    begin, stop = begin[full], stop[full]
    row = np.searchsorted(at, begin, side="right") - 1
    _, lead = _again(rolling.spans_hash(sums, begin, stop) ^ rolling.mixed((stop - begin).astype(np.uint64)), row)
    lines = np.bincount(row[~lead], minlength=n)

    runs = np.maximum(words - 2, 0)
    row = np.repeat(np.arange(n), runs)
    place = firsts[row] + np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)
    three = rolling.windows_hash(rolling.prefix_sums(rolling.spans_hash(sums, starts, ends)), 3)
    times, _ = _again(three[place], row)
    inside = np.zeros(len(starts) + 1, np.int64)
    np.add.at(inside, place[times > 1], 1)
    np.add.at(inside, place[times > 1] + 3, -1)
    repeated = np.r_[0, np.cumsum(np.cumsum(inside[:-1]) > 0)]
    return {"n_words": words, "word_chars": np.diff(length[firsts]), "n_symbols": np.diff(symbols[at]), "n_dup_lines": lines, "n_repeat_words": np.diff(repeated[firsts])}


MEASURED = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, chars_per_token double, fallback_share double, entropy double"


def judge_quality(docs: DataFrame, vocabularies: str, language: str = "lang") -> DataFrame:
    """Measures of every document and whether it is kept.

    A document fails the base rules with fewer than 50 words, or if more than half of
    them stand in repeated three-word runs. Otherwise its characters per token, share of
    byte-fallback tokens and token entropy must lie in the band of its language and size
    class (by powers of two of tokens): median and robust deviation over all different texts that
    pass the base rules, so that copies of one text do not set the band. ``vocabularies`` is a folder that all executors have. A NULL or missing
    language is a language of its own; NULL texts are empty. Returns doc_id and the measures,
    base_failed and kept, one row for each input row.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = F.col(language) if language in docs.columns else F.lit(None)
    texts = with_text(docs.select("doc_id", F.coalesce(kind.cast("string"), F.lit("")).alias("language"), "text")).withColumn("copy", F.xxhash64("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level, piece = _vocabularies(vocabularies)
        for part in pieces(batches):
            found = text_measures(part.column("text"))
            words = [t.split() for t in part.column("text").to_pylist()]
            sizes = np.array([len(x) // 2 for x in level.ids(words)], np.int64)
            ids = piece.ids(words)
            count = np.array([len(x) // 2 for x in ids], np.int64)
            flat = np.frombuffer(b"".join(ids), "<u2").astype(np.int64)
            # ids 3 to 258 are single bytes, 0 is unknown
            bytes_ = np.r_[0, np.cumsum(flat < 259)]
            ends = np.cumsum(count)
            found["chars_per_token"] = found["word_chars"] / np.maximum(sizes, 1)
            found["fallback_share"] = (bytes_[ends] - bytes_[ends - count]) / np.maximum(count, 1)
            found["entropy"] = _entropy(flat, count)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "language", "copy")), pa.array(count), *map(pa.array, found.values())], names=["doc_id", "language", "copy", "tokens", *found])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = written(texts.mapInArrow(measure, f"doc_id {kind}, language string, copy long, tokens long, {MEASURED}"), f"{work_dir(spark, 'fertility')}/measures")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = measured.withColumns({"base_failed": failed, "size": F.floor(F.log2(F.greatest("tokens", F.lit(1))))})
    names = list(LEAST_BAND)
    texts = measured.where(~F.col("base_failed")).select("language", "size", "copy", *names).dropDuplicates(["language", "size", "copy"])
    middle = texts.groupBy("language", "size").agg(*(F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"_{c}") for c in names))
    rows = measured.join(checked_broadcast(middle), ["language", "size"], "left")
    good = ~F.col("base_failed")
    for c in names:
        low, mid, high = (F.col(f"_{c}")[i] for i in range(3))
        good &= F.abs(F.col(c) - mid) <= F.greatest(DEVIATIONS * (high - low) / 1.349, F.lit(LEAST_BAND[c]))
    return rows.withColumn("kept", F.coalesce(good, F.lit(False))).select("doc_id", *(f.split()[0] for f in MEASURED.split(", ")), "base_failed", "kept")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts, token measures and verdict for every document."""
    out = judge_quality(read(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, *LEAST_BAND)
