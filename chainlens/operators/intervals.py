"""Joining rows whose intervals of time overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_pairs(rows: DataFrame, group: str, member: str, start: str, end: str, years: int = 1) -> DataFrame:
    """Pairs of different members of a group whose intervals share an instant; ends belong to them, a NULL end is open.

    Returns ``group``, ``a`` and ``b`` (the smaller member first), ``overlap_from`` and ``overlap_to``. Members must
    be unique within a group. An overlap begins when the later of two intervals starts. So each
    interval is laid into all slices of ``years`` years that it touches, and meets those that start in one of them:
    no pair is seen twice, and intervals far apart never meet.
    """
    span = rows.select(group, F.col(member).alias("m"), F.col(start).alias("s"), F.col(end).alias("e")).where("s is not null and (e is null or e >= s)")
    last = span.agg(F.max(F.year("s"))).first()[0]
    slice_of = lambda year: F.floor(year / F.lit(years))
    touched = F.sequence(slice_of(F.year("s")), slice_of(F.least(F.year("e"), F.lit(last))))  # least() passes over NULL
    early = span.select(group, F.explode(touched).alias("slice"), *(F.col(c).alias(f"{c}1") for c in "mse"))
    late = span.select(group, slice_of(F.year("s")).alias("slice"), *(F.col(c).alias(f"{c}2") for c in "mse"))
    first = (F.col("s1") < F.col("s2")) | ((F.col("s1") == F.col("s2")) & (F.col("m1") < F.col("m2")))
    met = early.join(late, [group, "slice"]).where(first & (F.col("e1").isNull() | (F.col("e1") >= F.col("s2"))))
    return met.select(group, F.least("m1", "m2").alias("a"), F.greatest("m1", "m2").alias("b"), F.col("s2").alias("overlap_from"),
                      F.least("e1", "e2").alias("overlap_to"))
