import datetime as dt
import os
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from chainlens.functions.dates import parse_date_text
from chainlens.operators import maintenance
from chainlens.operators.ordering import with_positions
from chainlens.sources.tables import TABLES

T = dt.datetime


def test_parse_date_text(spark):
    cases = [("2024-02-29", "date", dt.date(2024, 2, 29), T(2024, 2, 29)),
             ("  2024-03-01\t", "date", dt.date(2024, 3, 1), T(2024, 3, 1)),
             ("2024-03-01 13:45:10", "timestamp", dt.date(2024, 3, 1), T(2024, 3, 1, 13, 45, 10)),
             ("2023-02-29", "invalid", None, None), ("2024-03-01 24:00:00", "invalid", None, None),
             ("01/03/2024", "invalid", None, None), ("Invalid Date", "invalid", None, None),
             ("", "invalid", None, None), (None, "null", None, None), ("2024-3-1", "invalid", None, None)]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, s string")
    for r in df.select("i", parse_date_text("s").alias("p")).collect():
        _, status, day, ts = cases[r.i]
        assert (r.p.status, r.p.day, r.p.ts) == (status, day, ts), cases[r.i]


def test_conform_keeps_every_row_once(spark, scratch):
    spec = TABLES["user_questions"]
    df = spark.createDataFrame([(1, "q", None), (None, "q", None), (2, "x" * 501, None), (3, "x" * 500, None)],
                               spec.schema)
    path = os.path.join(scratch, "uq")
    maintenance.conform(df, spec, path)
    back = spark.read.parquet(path)
    got = {(r.question_id, r.conform_status, r.reject_reason) for r in back.collect()}
    assert got == {(1, "valid", None), (None, "rejected", "null_key"), (2, "rejected", "too_long:question_text"),
                   (3, "valid", None)}


def test_upsert_latest_change_wins_and_inserts_new_keys(spark):
    base = spark.createDataFrame([(1, "a", "t1", 5), (2, "b", "t2", 6)], "id bigint, name string, kind string, qty bigint")
    changes = spark.createDataFrame(
        [(10, 1, T(2024, 1, 2), "a2", 7), (11, 1, T(2024, 1, 1), "late", 8), (12, 3, T(2024, 1, 1), "new", None),
         (13, 1, T(2024, 1, 2), None, 9), (13, 1, T(2024, 1, 2), None, 9)],
        "cid bigint, id bigint, at timestamp_ntz, name string, qty bigint")
    win = maintenance.latest_per_key(changes, "id", ["at", "cid"], ["name", "qty"])
    got = {tuple(r) for r in maintenance.upsert(base, win, "id", ["name", "qty"]).collect()}
    assert got == {(1, None, "t1", 9), (2, "b", "t2", 6), (3, "new", None, None)}


def test_validity_intervals(spark):
    ch = spark.createDataFrame([(1, 7, T(2024, 1, 3)), (2, 7, T(2024, 1, 1)), (3, 7, T(2024, 1, 3)),
                                (4, 8, T(2024, 1, 5))], "cid bigint, id bigint, at timestamp_ntz")
    got = {r.cid: (r.valid_from, r.valid_to, r.is_current)
           for r in maintenance.validity_intervals(ch, "id", "at", "cid").collect()}
    assert got == {2: (T(2024, 1, 1), T(2024, 1, 3), False), 1: (T(2024, 1, 3), T(2024, 1, 3), False),
                   3: (T(2024, 1, 3), None, True), 4: (T(2024, 1, 5), None, True)}


def test_split_conflicts(spark):
    df = spark.createDataFrame([(1, Decimal("1.0")), (1, Decimal("1.0")), (2, Decimal("1.0")), (2, Decimal("2.0")),
                                (3, None), (3, None)], "id bigint, q decimal(20,4)")
    got = {(r.id, str(r.q), r.copies, r.conflict) for r in maintenance.split_conflicts(df, "id").collect()}
    assert got == {(1, "1.0000", 2, False), (2, "1.0000", 1, True), (2, "2.0000", 1, True), (3, "None", 2, False)}


def test_append_new_keys_refuses_existing(spark):
    existing = spark.createDataFrame([(1,), (2,)], "k bigint")
    rows = spark.createDataFrame([(2,), (3,), (3,), (None,)], "k bigint")
    assert sorted(r.k for r in maintenance.append_new_keys(existing, rows, "k").collect()) == [3]


def test_positions_follow_a_total_order(spark):
    names = ["b", "a", None, "B", " a", "a", "c", None] * 5
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "id bigint, name string")
    got = with_positions(df, [F.col("name").asc_nulls_last(), F.col("id").asc()], partitions=3).collect()
    want = sorted(enumerate(names), key=lambda t: (t[1] is None, (t[1] or "").encode(), t[0]))
    assert [r.id for r in sorted(got, key=lambda r: r.position)] == [i for i, _ in want]
    assert sorted(r.position for r in got) == list(range(1, len(names) + 1))


def test_vector_text_round_trip(spark):
    from chainlens.functions import vectors as V

    rows = [(1, [0.5, -0.25, 1e-7]), (2, None), (3, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "k bigint, v array<float>")
    back = df.select("k", "v", V.from_text(V.to_text(F.col("v")), 3).alias("w")).collect()
    got = {r.k: r.w for r in back}
    assert got[1] == [0.5, -0.25, float(np.float32(1e-7))] and got[2] is None and got[3] is None
    bad = spark.createDataFrame([("[1.0, oops]",), ("not json",)], "t string")
    assert all(r.w is None for r in bad.select(V.from_text(F.col("t")).alias("w")).collect())


def test_intervals_follow_time_not_arrival(spark):
    rows = [(1, 7, 30), (2, 7, 10), (3, 7, 30), (4, 8, 5)]
    df = spark.createDataFrame(rows, "c bigint, k bigint, at bigint")
    got = {r.c: (r.valid_from, r.valid_to, r.is_current) for r in maintenance.validity_intervals(df, "k", "at", "c").collect()}
    assert got == {2: (10, 30, False), 1: (30, 30, False), 3: (30, None, True), 4: (5, None, True)}
