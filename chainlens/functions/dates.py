"""Typing dates that are stored as text.

``parse_date_text`` accepts exactly two shapes after surrounding white space is
removed: ``YYYY-MM-DD`` (a real calendar date) and ``YYYY-MM-DD HH:MM:SS``
(24-hour clock). Anything else -- other day/month orders, ``Invalid Date``,
empty text, impossible dates -- is reported as ``invalid`` rather than raising,
so one bad row never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainlens.functions.text import strip_ws

DATE_SHAPE = r"^(\d{4})-(\d{2})-(\d{2})$"
TIMESTAMP_SHAPE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _part(s: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(s, pattern, idx).cast("int")


def parse_date_text(text: Column | str) -> Column:
    """Struct ``(status, day, ts)``: status is 'date', 'timestamp', 'null' or 'invalid'."""
    if isinstance(text, str):
        text = F.col(text)
    s = strip_ws(text)
    as_date = F.try_make_timestamp_ntz(
        _part(s, DATE_SHAPE, 1), _part(s, DATE_SHAPE, 2), _part(s, DATE_SHAPE, 3),
        F.lit(0), F.lit(0), F.lit(0),
    )
    h, mi, sec = (_part(s, TIMESTAMP_SHAPE, i) for i in (4, 5, 6))
    as_ts = F.when(
        (h < 24) & (mi < 60) & (sec < 60),
        F.try_make_timestamp_ntz(
            _part(s, TIMESTAMP_SHAPE, 1), _part(s, TIMESTAMP_SHAPE, 2), _part(s, TIMESTAMP_SHAPE, 3), h, mi, sec
        ),
    )
    is_date = s.rlike(DATE_SHAPE) & as_date.isNotNull()
    is_ts = s.rlike(TIMESTAMP_SHAPE) & as_ts.isNotNull()
    status = (
        F.when(text.isNull(), F.lit("null"))
        .when(is_date, F.lit("date"))
        .when(is_ts, F.lit("timestamp"))
        .otherwise(F.lit("invalid"))
    )
    ts = F.when(is_date, as_date).when(is_ts, as_ts)
    return F.struct(status.alias("status"), F.to_date(ts).alias("day"), ts.alias("ts"))


def parsed_day(text: Column | str) -> Column:
    """The calendar day of a text date, NULL unless it parses."""
    return parse_date_text(text).getField("day")
