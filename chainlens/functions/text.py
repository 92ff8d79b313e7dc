"""Text clean-up expressions for labels and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_label(c: Column | str) -> Column:
    """Trimmed, lower-cased label; NULL stays NULL."""
    if isinstance(c, str):
        c = F.col(c)
    return F.lower(strip_ws(c))


def collapse_ws(c: Column) -> Column:
    """Trimmed, lower-cased text with runs of white space collapsed to one space."""
    return F.regexp_replace(F.lower(strip_ws(c)), r"\s+", " ")
