"""As-of joins: each row meets the latest state that was valid at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_at_day_end(rows: DataFrame, key: str, day: str, changes: DataFrame, changed_at: str, change_id: str,
                     values: Sequence[str]) -> DataFrame:
    """``rows`` with ``state``: the ``values``, time and id of the key's latest change up to the end of the row's day.

    Changes of one instant are ranked by ``change_id``. ``state`` is NULL if there is no such change, or the
    row has no key or day; a change to NULL values is a state like any other. All rows are kept.

    Days and changes of a key are first reduced to one row for each day and then merged in the order of
    time, so that a key with a large share of the rows costs no more than the days on which it occurs. The
    states return to the rows by key and day, which spreads such a key over tasks.
    """
    asked = rows.select(F.col(key).alias("_key"), F.col(day).alias("_day")).where("_key is not null and _day is not null").distinct()
    latest = F.max(F.struct(changed_at, change_id, *values)).alias("_new")
    daily = changes.groupBy(F.col(key).alias("_key"), F.to_date(changed_at).alias("_day")).agg(latest)
    events = asked.withColumn("_asked", F.lit(True)).unionByName(daily, allowMissingColumns=True)
    events = events.groupBy("_key", "_day").agg(F.max("_asked").alias("_asked"), F.max("_new").alias("_new"))
    until = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    states = events.withColumn("state", F.last("_new", ignorenulls=True).over(until)).where("_asked").select("_key", "_day", "state")
    return rows.join(states, (F.col(key) == F.col("_key")) & (F.col(day) == F.col("_day")), "left").drop("_key", "_day")
