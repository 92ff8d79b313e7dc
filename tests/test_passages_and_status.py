"""Passages against plain Python, and status counts from a stream in several restarts."""

import os

import numpy as np
from chainlens.plans import facts
from chainlens.sources import read_table
from chainlens.streaming import jobs


def test_status_counts_follow_the_latest_change(spark, scratch):
    orders = spark.createDataFrame([(1, "Pending"), (2, " shipped"), (3, None)], "order_id bigint, status string")
    # Made-up changes: a late one, a repeated one, a tie, a NULL status and a new order.
    steps = [[(1, 1, "2024-01-05", "Shipped"), (2, 9, "2024-01-01", "pending")],
             [(3, 1, "2024-01-02", "Cancelled"), (1, 1, "2024-01-05", "Shipped"), (4, 2, "2024-02-01", "Pending"), (5, 2, "2024-02-01", None)]]
    seen = []
    for step in steps:
        rows = spark.createDataFrame(step, "status_change_id bigint, order_id bigint, at string, status string")
        rows.selectExpr("status_change_id", "order_id", "cast(at as timestamp_ntz) changed_at", "status").write.mode("append").parquet(f"{scratch}/landing")
        counts = jobs.order_status_stream(spark, orders, f"{scratch}/landing", f"{scratch}/result", f"{scratch}/checkpoint", 1, 2)
        seen.append({r.status: r.orders for r in counts.collect()})
    assert seen == [{"shipped": 2, None: 1, "pending": 1}, {"shipped": 1, None: 2, "pending": 1}]


def test_status_changes_are_followed_without_a_python_call_for_each_order(spark, scratch):
    orders = spark.createDataFrame([(1, "Pending"), (2, "Pending")], "order_id bigint, status string")
    # Made-up changes: the second file holds an older change of order 1 and a newer one of order 2.
    for n, rows in enumerate([[(1, 1, "2024-01-05", "Shipped"), (2, 2, "2024-01-05", "Shipped")],
                              [(3, 1, "2024-01-02", "Cancelled"), (4, 2, "2024-01-06", "Delivered")]]):
        step = spark.createDataFrame(rows, "status_change_id bigint, order_id bigint, at string, status string").coalesce(1)
        step.selectExpr("status_change_id", "order_id", "cast(at as timestamp_ntz) changed_at", "status").write.mode("append").parquet(f"{scratch}/landing")
    counts = jobs.order_status_stream(spark, orders, f"{scratch}/landing", f"{scratch}/result", f"{scratch}/checkpoint", 1, 2)
    assert {r.status: r.orders for r in counts.collect()} == {"shipped": 1, "delivered": 1}
    state = "".join(r.value for r in spark.read.text(f"{scratch}/checkpoint/state/0/_metadata/*").collect())
    assert "stateStoreSave" in state and "Pandas" not in state and "flatMapGroups" not in state


def test_accepted_portal_reviews_join_the_stored_ones(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    verdicts = facts.load_portal_reviews_to(spark, root, f"{scratch}/out")
    stored, table = read_table(spark, root, "supplier_reviews"), spark.read.parquet(f"{scratch}/out/supplier_reviews")
    accepted = verdicts.where("problem is null")
    assert table.columns == stored.columns and accepted.count() > 0
    assert table.count() == stored.count() + accepted.count() == table.select("review_id").distinct().count()
    assert spark.read.parquet(f"{scratch}/out/rejected").count() == verdicts.count() - accepted.count()
