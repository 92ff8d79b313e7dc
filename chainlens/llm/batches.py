"""Reading text columns of Arrow batches as NumPy arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of text handled at once; a longer single text is still handled whole.
PIECE_BYTES = 2 << 20

#: Rows that a sample has room for in each group.
LEAST_ROWS = 20

#: White space that separates words, as byte codes.
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, folder: str) -> DataFrame:
    """The rows of ``df`` stored in ``folder`` and read from there, so that later steps do not repeat its work."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread_sample(rows: DataFrame, group: str, sample: int) -> DataFrame:
    """About ``sample`` of ``rows``, spread over the values of ``group`` so that rare ones keep all their rows.

    A hash of doc_id chooses, and every value has room for ``LEAST_ROWS`` rows. The column
    ``weight`` tells how many rows of its group a chosen row stands for. Rows without doc_id or group are left out.
    """
    rows = rows.where(F.col("doc_id").isNotNull() & F.col(group).isNotNull())
    sizes = sorted(((r["n"], r[group]) for r in rows.groupBy(group).agg(F.count("*").alias("n")).collect()))
    left, weights = sample, []
    for i, (n, value) in enumerate(sizes):
        take = min(n, max(LEAST_ROWS, left // (len(sizes) - i)))
        left -= take
        weights.append((value, n / take))
    table = rows.sparkSession.createDataFrame(weights, f"`{group}` string, weight double")
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    return rows.join(F.broadcast(table), group).where(chance * F.col("weight") < 1)


def with_text(df: DataFrame, column: str = "text") -> DataFrame:
    """``df`` with NULL texts read as empty."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit("")))


def offsets(column: pa.Array) -> np.ndarray:
    """First byte of each text within the column's data, and the end of the last."""
    if not len(column):
        return np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, end to end, and where each text starts (with the total last)."""
    at = offsets(column)
    data = column.buffers()[2] if len(column) else None
    return (np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)), at - at[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES, rows: int = 5000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``size`` bytes of text, or one row, and at most ``rows`` rows."""
    for batch in batches:
        at = offsets(batch.column(column))
        start = 0
        while start < len(batch):
            end = max(start + 1, min(start + rows, int(np.searchsorted(at, at[start] + size, side="right")) - 1))
            yield batch.slice(start, end - start)
            start = end


def word_bounds(data: np.ndarray, doc_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the index of each document's first word (with the total last)."""
    word = ~_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    cut = doc_starts[(doc_starts > 0) & (doc_starts < len(data))]
    first[cut] = word[cut]
    last[cut - 1] = word[cut - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, doc_starts)
