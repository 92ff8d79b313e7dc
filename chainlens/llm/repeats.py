"""Where strings of a fixed length occur more than once in a corpus.

Windows (strings of ``length`` bytes or words) are grouped into runs that share
their smallest inner hash (see ``rolling``). Only runs whose key recurs are kept.
Runs with the same content, a *slice*, are judged once; different slices with one
key are compared window by window by the calling operator's method. A key with
more slices than one task should hold has its windows compared by a hash
aggregation instead, which combines within tasks before it shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm import rolling
from chainlens.llm.batches import pieces, utf8, with_text, word_bounds, written
from chainlens.session import ship_package, work_dir

#: Slices of one key that a task compares at most.
GROUP_SLICES = 20_000
#: Bytes of slices compared at once.
BLOCK_BYTES = 2 << 20

ALWAYS = -(1 << 63)
RUN = "key long, slice long, doc_id long, check int, at int, n int, twin boolean"
CUT = "key long, slice long, doc_id long, body binary"
FOUND = "key long, slice long, start int, n int, first long"


@dataclass(frozen=True)
class Windows:
    """What a window is: ``length`` words or bytes, and which of its occurrences count as repeats.

    ``earlier``: a window repeats only where a document with a smaller id holds it
    too; otherwise wherever it starts anywhere else.
    """

    length: int
    gram: int
    words: bool
    earlier: bool

    def symbols(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Prefix sums over the symbols, first symbol of each document, start and end byte of each symbol."""
        data, at = utf8(column)
        sums = rolling.prefix_sums(rolling.BYTE_VALUES[data])
        if not self.words:
            place = np.arange(len(data) + 1)
            return sums, at, place[:-1], place[1:]
        starts, ends, firsts = word_bounds(data, at)
        return rolling.prefix_sums(rolling.spans_hash(sums, starts, ends)), firsts, starts, ends


def identified(docs: DataFrame) -> DataFrame:
    """doc_id, text and a check number that tells apart rows with one id but different texts."""
    docs = with_text(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), "text"))
    return docs.select("doc_id", F.xxhash64("text").bitwiseAND(0xFFFFF).cast("int").alias("check"), "text")


def repeated_runs(docs: DataFrame, what: Windows) -> DataFrame:
    """Runs whose key occurs again (for ``earlier``: in another document)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sums, firsts, _, _ = what.symbols(piece.column("text"))
            key, doc, at, n, twin = rolling.runs(sums, firsts, what.length, what.gram)
            cut = rolling.spans_hash(sums, at, at + n + what.length - 1)
            ids, check = (piece.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "check"))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                key.view(np.int64), cut.view(np.int64), ids[doc], check[doc], (at - firsts[doc]).astype(np.int32), n.astype(np.int32), twin)],
                names=["key", "slice", "doc_id", "check", "at", "n", "twin"])

    runs = docs.mapInArrow(find, RUN)
    if what.earlier:
        seen = runs.groupBy("key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    else:
        seen = runs.groupBy("key").agg(F.count("*").alias("runs"), F.max("twin").alias("twin")).where("runs > 1 or twin")
    return runs.join(seen.select("key"), "key")


def whole_groups(batches: Iterator[pa.RecordBatch], column: str = "body") -> Iterator[pa.Table]:
    """Rows sorted by key, regrouped into tables that never split a key."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in pieces(batches, column, BLOCK_BYTES):
        held.append(batch)
        size += batch.nbytes
        if size < BLOCK_BYTES:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column("key").to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut).combine_chunks()
            rest = table.slice(cut).combine_chunks()
            held, size = rest.to_batches(), rest.nbytes
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def ranges(slices: np.ndarray, at: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring windows of one slice with the same ``first`` as (slice, start, length, first); input in order."""
    if not len(at):
        return slices, at, at, first
    new = np.r_[True, (np.diff(slices) != 0) | (np.diff(at) != 1) | (np.diff(first) != 0)]
    begin = np.flatnonzero(new)
    return slices[begin], at[begin], np.diff(np.append(begin, len(at))), first[begin]


Compare = Callable[[np.ndarray, pa.Array, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def repeated_windows(docs: DataFrame, what: Windows, compare: Compare, job: str, group_slices: int = GROUP_SLICES) -> DataFrame:
    """For each document row (doc_id, check, text) the repeated windows as ``spans``: array of (at, n).

    ``compare(keys, bodies, first_docs)`` gets slices sorted by key and returns the
    repeated windows as (row, window, smallest document that holds it), in order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = work_dir(spark, job)
    docs = identified(docs)
    runs = written(repeated_runs(docs, what), f"{folder}/runs")
    one = runs.groupBy("key", "slice").agg(F.min(F.struct("doc_id", "check", "at", "n", "twin")).alias("one"), F.count("*").alias("times"))
    one = one.select("key", "slice", "one.*", "times")
    # windows need a closer look where slices differ, or where one slice can hold the same window twice
    groups = one.groupBy("key").agg(F.count("*").alias("slices"), F.max("twin").alias("twins"))
    groups = groups.where("slices > 1" if what.earlier else "slices > 1 or twins")
    open_ = one.join(groups, "key").groupBy("doc_id", "check").agg(F.collect_list(F.struct("key", "slice", "at", "n", "slices")).alias("cuts"))
    texts = docs.repartition("doc_id", "check")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            _, firsts, starts, ends = what.symbols(piece.column("text"))
            data = utf8(piece.column("text"))[0].tobytes()
            cuts = piece.column("cuts")
            row = np.repeat(np.arange(len(piece)), cuts.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64))
            flat = cuts.flatten()
            at = flat.field("at").to_numpy() + firsts[row]
            lo, hi = starts[at], ends[at + flat.field("n").to_numpy() + what.length - 2]
            for i in range(0, len(lo), 5000):  # bounded output batches
                part = slice(i, i + 5000)
                yield pa.RecordBatch.from_arrays([
                    flat.field("key")[part], flat.field("slice")[part], piece.column("doc_id").take(pa.array(row[part])),
                    pa.array([data[a:b] for a, b in zip(lo[part], hi[part])], pa.binary()), flat.field("slices")[part]],
                    names=["key", "slice", "doc_id", "body", "slices"])

    bodies = texts.join(open_, ["doc_id", "check"]).mapInArrow(cut, CUT + ", slices long")
    bodies = written(bodies, f"{folder}/slices")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            keys, cuts = (table.column(c).to_numpy() for c in ("key", "slice"))
            row, at, n, first = ranges(*compare(keys, table.column("body").chunk(0), table.column("doc_id").to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[row], cuts[row], at.astype(np.int32), n.astype(np.int32), first.astype(np.int64))],
                                             names=["key", "slice", "start", "n", "first"])

    few = bodies.where(F.col("slices") <= group_slices).select("key", "slice", "doc_id", "body")
    found = few.repartitionByRange("key").sortWithinPartitions("key", "doc_id").mapInArrow(match, FOUND)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "body", 1 << 18):
            sums, firsts, _, _ = what.symbols(piece.column("body"))
            hashes = rolling.windows_hash(sums, what.length)
            count = np.diff(firsts) - what.length + 1
            row = np.repeat(np.arange(len(piece)), count)
            at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_arrays([*(piece.column(c).take(pa.array(row)) for c in ("key", "slice", "doc_id")),
                                              pa.array(at.astype(np.int32)), pa.array(hashes[firsts[row] + at].view(np.int64))],
                                             names=["key", "slice", "doc_id", "start", "window"])

    many = bodies.where(F.col("slices") > group_slices).mapInArrow(listed, "key long, slice long, doc_id long, start int, window long")
    shared = many.groupBy("window").agg(F.count("*").alias("times"), F.min("doc_id").alias("first")).where("times > 1")
    across = many.join(shared, "window").select("key", "slice", "start", F.lit(1).alias("n"), "first")
    found = found.unionByName(across)
    if not what.earlier:
        found = found.withColumn("first", F.lit(ALWAYS))

    whole = one.select("key", "slice", (F.col("doc_id") if what.earlier else F.when(F.col("times") > 1, F.lit(ALWAYS))).alias("since"))
    inside = found.groupBy("key", "slice").agg(F.collect_list(F.struct("start", "n", "first")).alias("parts"))
    judged = runs.join(whole.join(inside, ["key", "slice"], "left"), ["key", "slice"])
    all_of_it = F.array(F.struct(F.col("at"), F.col("n")))
    some = F.transform(F.filter("parts", lambda p: p["first"] < F.col("doc_id")), lambda p: F.struct((p["start"] + F.col("at")).alias("at"), p["n"].alias("n")))
    judged = judged.select("doc_id", "check", F.when(F.col("since") < F.col("doc_id"), all_of_it).otherwise(some).alias("spans")).where("size(spans) > 0")
    spans = judged.groupBy("doc_id", "check").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return texts.join(spans, ["doc_id", "check"], "left")


def covered(firsts: np.ndarray, spans: pa.Array, length: int) -> np.ndarray:
    """Which symbols lie in a repeated window, for rows whose symbols start at ``firsts``."""
    edges = np.zeros(int(firsts[-1]) + 1, np.int64)
    counts = np.nan_to_num(spans.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = spans.flatten()
    begin = flat.field("at").to_numpy() + np.repeat(firsts[:-1], counts)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + flat.field("n").to_numpy() + length - 1, -1)
    return np.cumsum(edges[:-1]) > 0
