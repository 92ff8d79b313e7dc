"""Finding faults in conversations and repairing them with the cheapest edits.

A whole conversation reads ``system? (user assistant)+``. For each length that such a series
can have, its turns are aligned with the roles wanted there by dynamic programming, as strings
are for their edit distance. All lengths share one table, since the series ends alike; only the
band of it is filled that can cost no more than the best repair known so far.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chainlens.session import ship_package

#: Costs of edits: a new role, a deletion, an empty turn put in, and keeping a turn that breaks off.
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
_FAR = 1 << 40
#: White space, and the last character that is none.
_SEEN = r"[^ \t-\r]"
_LAST = rf"({_SEEN})[ \t-\r]*\z"


def _simple_repair(turns: str) -> int:
    """What a plain repair costs: turns that fit stay, strange roles change, all others go."""
    cost, placed, system = 0, 0, False
    for turn in turns:
        if turn == "s" and not placed and not system:
            system = True
        elif turn == "ua"[placed % 2]:
            placed += 1
        elif turn in "so":
            cost, placed = cost + REROLE, placed + 1
        else:
            cost += DELETE
    cost += INSERT * (placed % 2) + DELETE * (system and not placed)
    return min(cost, DELETE * len(turns))


class _Alignment:
    """Costs of making the turns from each one on fill the last k places of a series, for all k within the band."""

    def __init__(self, turns: str):
        self.turns, n = turns, len(turns)
        limit = _simple_repair(turns)
        self.longest = n + limit // INSERT
        places = np.arange(self.longest + 1)
        # the last place is the assistant's, and those before it alternate
        fits = {"u": places % 2 == 0, "a": places % 2 == 1}
        strange = np.zeros(self.longest + 1, bool)
        self.price = {t: np.where(fits.get(t.lower(), strange), 0, REROLE) + BROKEN * t.isupper() for t in set(turns) - {"x"}}
        self.low = [max(0, n - i - limit // DELETE) for i in range(n + 1)]
        high = [min(self.longest, n - i + limit // INSERT) for i in range(n + 1)]
        inserts = INSERT * places
        self.rest = [inserts[self.low[n] : high[n] + 1]]
        for i in range(n - 1, -1, -1):
            after, low, size = self.rest[-1], self.low[i + 1], high[i + 1] + 1
            row = np.full(self.longest + 1, _FAR)
            row[low:size] = after + DELETE
            if turns[i] != "x":
                filled = row[low + 1 : size + 1]
                np.minimum(filled, after[: len(filled)] + self.price[turns[i]][low + 1 : size + 1], out=filled)
            band = slice(self.low[i], high[i] + 1)
            self.rest.append(np.minimum.accumulate(row[band] - inserts[band]) + inserts[band])
        self.rest.reverse()

    def cost(self, i: int, k: int) -> int:
        at = k - self.low[i]
        return int(self.rest[i][at]) if 0 <= at < len(self.rest[i]) else _FAR

    def opened(self, k: int) -> list[int]:
        """For each turn: the cost from there on if it or a later one is kept as the system's, all between deleted."""
        out = [_FAR]
        for i in range(len(self.turns) - 1, -1, -1):
            kept = BROKEN * (self.turns[i] == "S") + self.cost(i + 1, k) if k and self.turns[i] in "sS" else _FAR
            out.append(min(kept, out[-1] + DELETE))
        return out[::-1]

    def edits(self, k: int) -> str:
        """The cheapest edits for k places, each the first in the alphabet that keeps to the least cost."""
        opened, edits, i, n = self.opened(k), "", 0, len(self.turns)
        left = min(self.cost(0, k), opened[0])
        while i < n or k:
            turn = self.turns[i : i + 1]
            if turn and left == DELETE + min(self.cost(i + 1, k), opened[i + 1]):
                edits, i, left = edits + "D", i + 1, left - DELETE
                continue
            if k and left == INSERT + self.cost(i, k - 1):
                edits, k, left = edits + "I", k - 1, left - INSERT
            elif turn in ("s", "S") and left == opened[i]:
                edits, i, left = edits + "K", i + 1, self.cost(i + 1, k)
            else:
                price = int(self.price[turn][k])
                edits, i, k, left = edits + ("K" if price in (0, BROKEN) else "R"), i + 1, k - 1, left - price
            opened = defaultdict(lambda: _FAR)  # the series has begun
        return edits


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of a repair and its edits in order; of equally cheap ones, the first in the alphabet.

    ``turns`` has a letter for each turn: the initial of its role (``o`` for others), in upper case if
    its text breaks off, or ``x`` if it must go. Edits are K(eep), R(erole), D(elete) and I(nsert).
    """
    table = _Alignment(turns)
    system = [(i + 1, DELETE * i + BROKEN * (t == "S")) for i, t in enumerate(turns) if t in "sS"]
    costs = {k: min([table.cost(0, k), *(before + table.cost(i, k) for i, before in system if k)]) for k in range(0, table.longest + 1, 2)}
    least = min(costs.values())
    return least, min(table.edits(k) for k, cost in costs.items() if cost == least)


@F.pandas_udf(StructType([StructField("cost", LongType()), StructField("audit", StringType())]))
def _repairs(turns: pd.Series) -> pd.DataFrame:
    known = {t: cheapest_edits(t) for t in turns.unique()}
    return pd.DataFrame([known[t] for t in turns], columns=["cost", "audit"])


def _in_order(values: Column, item) -> Column:
    """The text of ``item`` for each collected (place, ...) struct, by place."""
    return F.transform(F.sort_array(F.collect_list(values)), item)


def find_faults(turns: DataFrame) -> DataFrame:
    """Each turn with its ``place`` in the conversation (from 1), its role's ``initial`` and its ``fault``.

    Turns stand in the order of ``turn`` (NULL first), then role and text. A fault is ``blank`` (no
    visible character), ``duplicate`` (an earlier turn has the same role and text) or ``truncated``
    (no full stop, question or exclamation mark at the end); the first that holds counts, else NULL.
    A NULL role or text is one space. Rows without conv_id belong to no conversation and go.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("initial", F.substring("role", 1, 1))
    same = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    last = F.regexp_extract("text", _LAST, 1)
    fault = F.when(last == "", "blank").when(F.col("again") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.withColumn("again", same).withColumn("fault", fault).drop("again")


def conversation_repairs(faults: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, from the rows of ``find_faults``.

    Returns conv_id, gaps (turn numbers missing between the first and the last), counts of each fault,
    ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit``, the edits by
    their initials. Only a letter for each turn is gathered, never its text.
    """
    ship_package(faults.sparkSession)
    before = F.lag("initial").over(Window.partitionBy("conv_id").orderBy("place"))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    rows = faults.withColumn("follows", F.when(F.col("place") > 1, F.concat(before, "initial"))).withColumn("letter", letter)
    new_turn = F.lag("turn").over(Window.partitionBy("conv_id").orderBy("place"))
    rows = rows.withColumn("new", (F.col("turn").isNotNull() & ~F.coalesce(new_turn == F.col("turn"), F.lit(False))).cast("long"))
    counts = [F.count(F.when(F.col("fault") == f, 1)).alias(f) for f in ("blank", "duplicate", "truncated")]
    found = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.sum("new"), F.lit(0)).cast("long").alias("gaps"), *counts,
        F.count(F.when(~F.col("follows").isin("su", "ua", "au"), 1)).alias("illegal"),
        F.array_join(_in_order(F.struct("place", "letter"), lambda x: x["letter"]), "").alias("turns"))
    return found.withColumn("repair", _repairs("turns")).select("*", "repair.*").drop("turns", "repair")


def repaired_turns(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: conv_id, ``position`` (ascending), role, text and ``edit``.

    Turns put in have an empty text. Each edit meets its turn by conversation and place, so that a
    long conversation is spread over many tasks.
    """
    edits = repairs.where("audit != ''").select("conv_id", "audit", F.posexplode(F.split("audit", "")).alias("position", "edit")).where("edit != ''")
    order = Window.partitionBy("conv_id").orderBy("position")
    edits = edits.drop("audit").withColumn("place", F.sum(F.when(F.col("edit") != "I", 1).otherwise(0)).over(order))
    edits = edits.withColumn("place", F.when(F.col("edit") != "I", F.col("place"))).where("edit != 'D'")
    rows = edits.join(faults.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left")
    # the system turn can only stand first; from there on roles alternate
    at = F.row_number().over(order)
    system = F.max(F.when((F.col("edit") == "K") & F.col("role").startswith("s"), 1).otherwise(0)).over(Window.partitionBy("conv_id"))
    due = F.when((F.col("at") - F.col("system")) % 2 == 1, "user").otherwise("assistant")
    rows = rows.withColumn("at", at).withColumn("system", system)
    return rows.select("conv_id", "position", F.when(F.col("edit") == "K", F.col("role")).otherwise(due).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"), "edit")


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and repair of each conversation in ``turns``, with a checksum of the repaired turns.

    The checksum is taken over ``role:text`` of all turns, joined by line ends; a conversation of
    which nothing is left has that of an empty text.
    """
    faults = find_faults(turns)
    repairs = conversation_repairs(faults)
    line = F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))
    texts = repaired_turns(faults, repairs).groupBy("conv_id").agg(F.sha2(F.array_join(_in_order(line, lambda x: x["line"]), "\n"), 256).alias("repaired_sha256"))
    return repairs.join(texts, "conv_id", "left").fillna({"repaired_sha256": EMPTY_SHA256})


#: SHA-256 of an empty text.
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
