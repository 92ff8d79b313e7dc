"""Spread and importance over shared orders, the vector index and the shipment stream, against plain Python on made-up rows."""

import datetime as dt
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from chainlens.operators import shared_groups
from chainlens.operators.asof import state_at_day_end
from chainlens.operators.intervals import overlapping_pairs
from chainlens.operators.keywords import search_index, write_index
from chainlens.sources.tables import TABLES
from chainlens.streaming import jobs

DAY = dt.date(2025, 1, 1)


def held_items(seed: int, orders: int, items: int) -> list[tuple]:
    """Lines (order, item, day) of orders with up to three of many items, some repeated or incomplete."""
    pick = random.Random(seed)
    rows = []
    for order in range(orders):
        day = DAY + dt.timedelta(days=pick.randrange(-5, 60))
        rows += [(order, pick.randrange(items), day) for _ in range(pick.randrange(1, 4))]
    return rows + rows[:5] + [(None, 1, DAY), (3, None, DAY), (900, 1, None)]


@pytest.mark.parametrize("seed", [2, 5])
def test_spread_in_time_follows_every_chain(spark, seed):
    rows = held_items(seed, 60, 40)
    groups = {}
    for order, item, day in rows:
        if None not in (order, item, day) and day >= DAY:
            groups.setdefault((order, day), set()).add(item)
    since, steps, step, changed = {0: DAY}, {0: 0}, 0, True
    while changed:
        step, changed, before = step + 1, False, dict(since)
        for (_, day), items in groups.items():
            if any(i in before and before[i] <= day for i in items):
                for i in items:
                    if i not in since or day < since[i]:
                        since[i], changed = day, True
                    steps.setdefault(i, step)
    df = spark.createDataFrame(rows, "order_id long, item_id long, day date")
    got = shared_groups.spread_in_time(df, "order_id", "item_id", "day", 0, "2025-01-01").collect()
    assert {r.item_id: (r.since, r.steps) for r in got} == {i: (since[i], steps[i]) for i in since}
    assert max(steps.values()) > 2


def test_importance_solves_the_equation(spark):
    rows = [(o, i) for o, i, _ in held_items(3, 50, 60)] + [(None, 77), (70, 78)]
    items = sorted({i for _, i in rows if i is not None})
    at, orders = {i: n for n, i in enumerate(items)}, {}
    for o, i in rows:
        if o is not None and i is not None:
            orders.setdefault(o, set()).add(at[i])
    w = np.zeros((len(items), len(items)))
    for held in orders.values():
        for a in held:
            for b in held - {a}:
                w[a, b] += 1
    total, n = w.sum(axis=0), len(items)
    want = np.linalg.solve(np.eye(n) - 0.85 * w / np.where(total > 0, total, 1), np.full(n, 0.15 / n))
    want[total == 0] = 1 / n
    got = {r.item_id: r.score for r in shared_groups.importance(spark.createDataFrame(rows, "order_id long, item_id long"), "order_id", "item_id").collect()}
    assert list(sorted(got)) == items
    assert np.allclose([got[i] for i in items], want, rtol=1e-4, atol=0)
    assert abs(sum(got.values()) - 1) < 1e-4
    alone = shared_groups.importance(spark.createDataFrame([(1, 5), (2, 6)], "order_id long, item_id long"), "order_id", "item_id").collect()
    assert sorted((r.item_id, r.score) for r in alone) == [(5, 0.5), (6, 0.5)]
    assert shared_groups.importance(spark.createDataFrame([], "order_id long, item_id long"), "order_id", "item_id").count() == 0


def test_importance_needs_few_rounds(spark, monkeypatch):
    folders, stored = [], shared_groups._stored
    monkeypatch.setattr(shared_groups, "_stored", lambda df, folder: folders.append(folder) or stored(df, folder))
    lines = spark.createDataFrame([(i, j) for i in range(1, 21) for j in (0, i)], "order_id long, item_id long")
    assert shared_groups.importance(lines, "order_id", "item_id").count() == 21
    assert sum("/scores-" in f for f in folders) <= 4


def test_keyword_search_reads_only_the_words_asked_for(spark, scratch):
    texts = [("t", i, f"word{i} shared") for i in range(50)] + [("t", 50, None), ("t", 51, "?!")]
    write_index(spark.createDataFrame(texts, "table_name string, row_key long, text string"), scratch + "/index")
    asked = spark.createDataFrame([(1, "WORD7, word7?"), (2, "nothing"), (3, None)], "question_id long, question_text string")
    found = search_index(spark, scratch + "/index", asked, 10)
    assert [(r.question_id, r.rank, r.row_key) for r in found.collect()] == [(1, 1, 7)]
    assert "In(word, [nothing,word7])" in found._jdf.queryExecution().toString().replace("`", "")


def test_state_at_day_end(spark):
    rows = spark.createDataFrame([(1, 5, DAY), (2, 5, dt.date(2025, 1, 3)), (3, 5, None), (4, None, DAY), (5, 6, DAY), (6, 5, dt.date(2024, 12, 1))],
                                 "id long, item long, day date")
    at = dt.datetime
    changes = spark.createDataFrame([(1, 5, at(2025, 1, 1, 23, 59), 10), (2, 5, at(2025, 1, 1, 23, 59), None), (3, 5, at(2025, 1, 2), 30), (3, 5, at(2025, 1, 2), 30),
                                     (4, 5, at(2025, 1, 4), 40)], "change long, item long, changed timestamp_ntz, price int")
    got = {r.id: r.state and (r.state.change, r.state.price) for r in state_at_day_end(rows, "item", "day", changes, "changed", "change", ["price"]).collect()}
    assert got == {1: (2, None), 2: (3, 30), 3: None, 4: None, 5: None, 6: None}


def test_overlapping_pairs_in_long_slices(spark):
    pick = random.Random(6)
    day = lambda: dt.datetime(pick.randrange(2015, 2026), pick.randrange(1, 13), pick.randrange(1, 29))
    rows = [(pick.randrange(3), i, day(), pick.choice([None, day(), day()])) for i in range(60)] + [(1, 99, None, None)]
    want = set()
    for g, a, s, e in rows:
        for h, b, t, f in rows:
            if g == h and a < b and s and t and (e is None or e >= s) and (f is None or f >= t) and (e is None or e >= t) and (f is None or f >= s):
                want.add((g, a, b, max(s, t), min((x for x in (e, f) if x), default=None)))
    df = spark.createDataFrame(rows, "g int, m long, s timestamp_ntz, e timestamp_ntz")
    for years in (1, 3):
        got = [tuple(r) for r in overlapping_pairs(df, "g", "m", "s", "e", years).collect()]
        assert len(got) == len(want) and set(got) == want


def test_first_reports_in_any_order(spark, scratch):
    ships = [(1, DAY, 7, "x", None), (2, DAY, 7, "x", None), (3, None, 8, "x", None), (4, DAY, None, "x", None)]
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    filed = [(10, 1, "r", at(5), None, None), (11, 1, "r", at(1, 3), None, None), (12, 2, "r", dt.datetime(2024, 12, 31), None, None),
             (13, 3, "r", at(2), None, None), (14, 99, "r", at(2), None, None), (15, 4, "r", at(3), None, None), (16, 4, "r", at(3), None, None), (17, None, "r", at(3), None, None)]
    paths = [os.path.join(scratch, d) for d in ("ships", "reports", "result", "checkpoint")]

    def land(table, rows, path):
        spark.createDataFrame(rows, TABLES[table].schema).coalesce(1).write.mode("append").parquet(path)

    def run():
        return {r.shipment_id: (r.warehouse_id, r.shipment_date, r.first_report_id, r.lag_days)
                for r in jobs.shipment_follow_up_stream(spark, *paths, state_partitions=2).collect()}

    land("shipments", ships[:2], paths[0])
    land("shipment_reports", filed[:1] + filed[5:], paths[1])
    assert run() == {1: (7, DAY, 10, 4), 2: (7, DAY, None, None)}
    land("shipments", ships[2:], paths[0])
    land("shipment_reports", filed[1:5], paths[1])
    want = {1: (7, DAY, 11, 0), 2: (7, DAY, None, None), 3: (8, None, None, None), 4: (None, DAY, 15, 2)}
    assert run() == want
    assert run() == want
