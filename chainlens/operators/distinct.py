"""Dropping repeated rows in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task compares, about.
TASK_ROWS = 500_000


def tasks_for(df: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """Into how many tasks ``df`` must be dealt, so that each holds about ``task_rows`` rows."""
    return 1 + df.count() // task_rows


def distinct_rows(df: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """The different rows of ``df``, as ``distinct`` gives them, with memory that does not grow with the table.

    Plain ``distinct`` first collects the different rows of each input split, and narrow rows compress so well
    that a split can hold tens of millions. Here rows are dealt into tasks by their number before any is kept.
    """
    return df.repartition(tasks_for(df, task_rows), *df.columns).distinct()
