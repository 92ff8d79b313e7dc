"""Removing long byte strings that occur more than once, by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import rolling
from chainlens.llm.batches import pieces, read, utf8
from chainlens.llm.repeats import ALWAYS, GROUP_SLICES, Windows, covered, repeated_windows

LENGTH = 400
#: A suffix is sorted by this many tokens, each the hash of an equal part of its first bytes.
TOKENS = 4


def tied(group: np.ndarray, tokens: list[np.ndarray]) -> np.ndarray:
    """Which suffixes of one group agree in every token, by multikey quicksort.

    One token decides the order at a time, and only suffixes still tied with
    another go on to the next.
    """
    rows = np.arange(len(group))
    for token in tokens:
        value = token[rows]
        order = np.lexsort((value, group))
        rows, group, value = rows[order], group[order], value[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (value[1:] != value[:-1])][: len(rows)]
        group = np.cumsum(new)
        alone = new & np.r_[new[1:], True][: len(rows)]
        rows, group = rows[~alone], group[~alone]
    return np.sort(rows)


def same_suffixes(length: int):
    """Compares slices by sorting the suffixes that start in them."""
    step = max(1, -(-length // TOKENS))

    def compare(keys: np.ndarray, bodies: pa.Array, _: np.ndarray):
        data, at = utf8(bodies)
        sums = rolling.prefix_sums(rolling.BYTE_VALUES[data])
        count = np.diff(at) - length + 1
        row = np.repeat(np.arange(len(keys)), count)
        start = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        place = start + at[row]
        token = rolling.windows_hash(sums, min(step, length))
        again = tied(keys[row], [token[place + min(i * step, length - step)] for i in range(TOKENS)])
        return row[again], start[again], np.full(len(again), ALWAYS)

    return compare


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, group_slices: int = GROUP_SLICES) -> DataFrame:
    """Documents without the bytes that lie in a ``length``-byte string that also starts elsewhere.

    Suffixes that can repeat are range-partitioned by their leading token at
    sampled splitters, and each bucket sorts its own by multikey quicksort. Keys with more
    than ``group_slices`` different slices are not sorted: a hash aggregation over all their
    windows finds the same repeats. Texts are
    UTF-8 bytes; matches stay within one document, may overlap, and are judged on the
    input. Returns doc_id, kept (binary), n_bytes, n_removed and n_spans. A NULL text
    counts as empty; repeated rows are documents of their own; a NULL doc_id stays NULL.
    Other input columns are ignored.
    """
    what = Windows(length=length, gram=max(1, length * 4 // 25), words=False, earlier=False)
    marked = repeated_windows(docs, what, same_suffixes(length), "repeated-strings", group_slices)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, at = utf8(piece.column("text"))
            gone = covered(at, piece.column("spans"), length)
            total = np.r_[0, np.cumsum(gone)]
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = at[:-1][at[:-1] < len(gone)]
            begins[inner] = gone[inner]
            begun = np.r_[0, np.cumsum(begins)]
            removed = np.diff(total[at])
            kept, ends = data[~gone].tobytes(), at - total[at]
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.array([kept[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
                pa.array(np.diff(at)), pa.array(removed), pa.array(np.diff(begun[at]))], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    out = marked.select("doc_id", "text", "spans").mapInArrow(strip, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit((1 << 63) - 1)))


def repeated_string_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeated strings take, and a digest of what is left."""
    kept = remove_repeated_strings(read(spark, root, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
