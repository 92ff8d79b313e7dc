"""Measures on the graph of members that share groups, such as items ordered together.

Two members are neighbours when a group holds both. The links themselves are never listed:
they would grow with the square of a group's size. Values flow from members to their groups
and back, so each round costs two joins over the memberships.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import work_dir


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """The rows of ``df`` written and reread: lineage stays short, and later joins know their size."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def spread_in_time(memberships: DataFrame, group: str, member: str, day: str, source: int, start: str) -> DataFrame:
    """What ``source`` can have touched since ``start``: ``member``, ``since`` (first day) and ``steps`` (fewest groups away).

    A group of a day is touched if it holds a member touched on that day or before, and touches all of its
    members. Rows with a NULL take no part. The source itself has ``start`` and 0. Runs until no
    group is new; each group spreads once, in the first round that reaches it.
    """
    spark = memberships.sparkSession
    folder = work_dir(spark, "spread-in-time")
    rows = memberships.select(F.col(group).alias("g"), F.col(member).alias("m"), F.col(day).alias("d"))
    rows = _stored(rows.where((F.col("d") >= F.lit(start).cast("date")) & F.col("g").isNotNull() & F.col("m").isNotNull()).distinct(), f"{folder}/rows")
    first = spark.range(1).select(F.lit(source).cast(memberships.schema[member].dataType).alias("m"), F.lit(start).cast("date").alias("since"), F.lit(0).alias("steps"))
    touched = fresh = _stored(first, f"{folder}/members-0")
    groups, step = None, 0
    while True:
        step += 1
        reached = rows.join(fresh, "m").where("d >= since").select("g").distinct()
        if groups is not None:
            reached = reached.join(groups, "g", "left_anti")
        reached = _stored(reached, f"{folder}/groups/step={step}")
        if reached.isEmpty():
            return touched.select(F.col("m").alias(member), "since", "steps")
        groups = spark.read.schema(reached.schema).parquet(*(f"{folder}/groups/step={i}" for i in range(1, step + 1)))
        found = rows.join(reached, "g").groupBy("m").agg(F.min("d").alias("day"))
        both = touched.join(found, "m", "full")
        better = F.col("since").isNull() | (F.col("day") < F.col("since"))
        merged = both.select("m", F.least("since", "day").alias("since"), F.coalesce("steps", F.lit(step)).alias("steps"), F.coalesce(better, F.lit(False)).alias("better"))
        merged = _stored(merged, f"{folder}/members-{step}")
        # a member touched earlier than known can reach further groups
        touched, fresh = merged.drop("better"), merged.where("better").drop("better")


def importance(memberships: DataFrame, group: str, member: str, damping: float = 0.85, error: float = 1e-4) -> DataFrame:
    """How central each member is: ``member`` and ``score``; all scores add up to 1.

    A member's score is its even share of ``1 - damping``, and ``damping`` times what its neighbours pass on:
    they divide their scores in proportion to the groups shared. Members without a neighbour have an even share of 1.
    Rows with a NULL group add no link. Each score ends within ``error`` (relative) of the exact solution.

    Links weigh the same both ways, so conjugate gradients solve for each member's score over its weight: they need
    at most as many rounds as plain repetition needs for half the digits, and far fewer where most members have many
    neighbours. What a round leaves unbalanced, at most ``c`` times each member's weight, is worth no more than
    ``c / (1 - damping)`` times the weight in the solution; that ends the rounds.
    """
    spark = memberships.sparkSession
    folder = work_dir(spark, "importance")
    rows = memberships.select(F.col(group).alias("g"), F.col(member).alias("m")).where("m is not null").distinct()
    members = _stored(rows.select("m").distinct(), f"{folder}/members")
    n = max(members.count(), 1)
    sizes = rows.where("g is not null").groupBy("g").agg(F.count("*").alias("size")).where("size > 1")
    rows = _stored(rows.join(sizes, "g"), f"{folder}/rows")
    linked = rows.groupBy("m").agg(F.sum(F.col("size") - 1).cast("double").alias("weight"), F.count("*").alias("held"))
    linked, rows = _stored(linked, f"{folder}/linked"), rows.select("g", "m")
    count, weight = linked.agg(F.count("*"), F.sum("weight")).first()
    # x: score over weight, first the same for all; left: what x leaves unbalanced; way: the direction of the next step
    x = count / n / weight if count else 0.0
    left = (1 - damping) * (1 / n - x * F.col("weight"))
    scores = linked.select("*", F.lit(x).alias("x"), left.alias("left"), (left / F.col("weight")).alias("way"))
    squares, step = F.sum(F.col("left") * F.col("left") / F.col("weight")), 0

    def unsettled() -> bool:
        off, least, size = state
        return bool(count) and size > 0 and not (least > 0 and off <= error * (1 - damping) * least)

    measures = F.max(F.abs("left") / F.col("weight")), F.min("x"), squares
    state = scores.agg(*measures).first()
    while unsettled():
        step += 1
        passed = rows.join(scores.select("m", "way"), "m").groupBy("g").agg(F.sum("way").alias("all"))
        got = rows.join(passed, "g").groupBy("m").agg(F.sum("all").alias("got"))
        # a member gets nothing of what it gave to its own groups
        pull = F.col("weight") * F.col("way") - damping * (F.col("got") - F.col("held") * F.col("way"))
        pulled = _stored(scores.join(got, "m").select(*scores.columns, pull.alias("pull")), f"{folder}/scores-{step}")
        far = state[2] / pulled.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        moved = pulled.withColumns({"x": F.col("x") + far * F.col("way"), "left": F.col("left") - far * F.col("pull")})
        before, state = state, moved.agg(*measures).first()
        scores = moved.withColumn("way", F.col("left") / F.col("weight") + state[2] / before[2] * F.col("way")).drop("pull")
    scores = scores.select("m", (F.col("x") * F.col("weight")).alias("last"))
    return members.join(scores, "m", "left").select(F.col("m").alias(member), F.coalesce("last", F.lit(1 / n)).alias("score"))
