"""Broadcasting only behind a size check.

A side is broadcast when its rows and bytes are counted and few. Otherwise ``checked_broadcast``
returns it unhinted, so the planner falls back to a shuffle join (with adaptive
skew-join splitting), and ``join_by_key`` deals it into tasks of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType, TimestampType

DEFAULT_MAX_ROWS = 200_000
#: Size of a broadcast side written as JSON text, which is larger than the rows in memory for most types.
MAX_BYTES = 256 << 20
#: Rows of the other side that one task of ``join_by_key`` holds, about.
HELD_ROWS = 100_000
#: Types whose values all take the same few bytes.
FIXED = (NumericType, DateType, TimestampType, TimestampNTZType, BooleanType)


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows and ``max_bytes`` bytes, else ``df``.

    The side is persisted first so that the counting job's result is reused by
    the join instead of being recomputed.
    """
    df = df.persist()
    fixed = all(isinstance(f.dataType, FIXED) for f in df.schema)
    size = F.lit(16 * len(df.columns)) if fixed else F.octet_length(F.to_json(F.struct("*")))
    rows, held = df.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()  # every task adds up its own part
    if rows <= max_rows and held <= max_bytes:
        return F.broadcast(df)
    df.unpersist()
    return df


def join_by_key(rows: DataFrame, side: DataFrame, key: str, how: str = "inner", max_rows: int = DEFAULT_MAX_ROWS,
                held_rows: int = HELD_ROWS) -> DataFrame:
    """``rows`` joined with ``side``, in which few rows share a ``key``.

    A side of at most ``max_rows`` rows is broadcast. A larger one is dealt into tasks by its number of rows, and
    each task holds its part while ``rows`` pass by. So memory depends neither on how many ``rows`` there are nor
    on how many of them share a key.
    """
    held = side.count()
    if held <= max_rows:
        return rows.join(checked_broadcast(side, max_rows), key, how)
    tasks = 1 + held // held_rows
    return rows.repartition(tasks, key).join(side.repartition(tasks, key).hint("shuffle_hash"), key, how)


def bounded_collect(df: DataFrame, max_rows: int) -> list:
    """Collect a result that is known to be small; refuse if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows to collect, found more")
    return rows
