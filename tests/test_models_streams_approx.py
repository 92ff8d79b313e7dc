import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainlens.operators import models as M
from chainlens.plans import graph_queries, reports
from chainlens.sources import read_table
from chainlens.streaming import jobs


def test_classifier_held_out_accuracy(spark):
    # Made-up, separable data: the class decides which block of components is large.
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        c = i % 3
        v = rng.normal(0, 0.1, 12)
        v[c * 4:(c + 1) * 4] += 1.0
        rows.append((i, ["low delay", "medium delay", "high delay"][c], [float(x) for x in v]))
    df = spark.createDataFrame(rows, "id bigint, label string, v array<float>")
    usable, feats = M.vector_features(F.col("v"), 12)
    df = df.where(usable).withColumn("features", feats)
    train, test = df.where(F.col("id") % 5 != 0), df.where(F.col("id") % 5 == 0)
    model, back = M.fit_classifier(train, "label")
    acc = M.classify(model, back, test).select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95


def test_regressor_and_risk_model_learn(spark):
    # Made-up linear data with a little noise.
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 5))
    y = x @ np.array([1.0, -2.0, 0.5, 0.0, 3.0]) + rng.normal(0, 0.05, 400)
    df = spark.createDataFrame([(i, [float(a) for a in r], float(t)) for i, (r, t) in enumerate(zip(x, y))],
                               "id bigint, v array<float>, y double")
    df = df.withColumn("features", M.vector_features(F.col("v"), 5)[1])
    train, test = df.where(F.col("id") % 4 != 0), df.where(F.col("id") % 4 == 0)
    pred = M.fit_regressor(train, "y").transform(test)
    rmse = pred.select(F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("y"), 2)))).first()[0]
    assert rmse < 0.2
    b = spark.createDataFrame([(float(a), float(a > 0)) for a in rng.normal(size=300)], "a double, late double")
    m = M.fit_binary(b, "late", ["a"])
    p = M.positive_probability(m, b, "p").select(F.avg((F.col("p") > 0.5).cast("double").eqNullSafe(F.col("late"))
                                                       .cast("double"))).first()[0]
    assert p > 0.95


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("compact_every", [1, 2, 8])
def test_item_change_stream_survives_restarts_and_late_changes(spark, scratch, compact_every):
    items_schema = ("item_id bigint, item_name string, item_type string, unit_price decimal(10,2), "
                    "quantity_in_stock bigint, supplier_id bigint, weight_category string")
    base = spark.createDataFrame([(1, "a", "t", None, 5, 9, "light"), (2, "b", "t", None, 6, 9, "heavy")], items_schema)
    ch = ("change_id bigint, item_id bigint, changed_at timestamp_ntz, item_name string, unit_price decimal(10,2), "
          "quantity_in_stock bigint, weight_category string")
    landing, table, ckpt = (os.path.join(scratch, d) for d in ("landing", "table", "ckpt"))
    t = dt.datetime
    batches = [[(10, 1, t(2024, 1, 5), "a-new", None, 7, "medium"), (11, 3, t(2024, 1, 1), "c", None, 1, None)],
               [(12, 1, t(2024, 1, 2), "a-late", None, 8, "light"), (10, 1, t(2024, 1, 5), "a-new", None, 7, "medium")],
               [(13, 3, t(2024, 1, 1), "c2", None, 2, None)]]
    for b in batches:
        _write(spark, b, ch, landing)
        out = jobs.item_upsert_stream(spark, base, landing, table, ckpt, compact_every=compact_every)
    got = {r.item_id: (r.item_name, r.quantity_in_stock, r.item_type) for r in out.collect()}
    assert got == {1: ("a-new", 7, "t"), 2: ("b", 6, "t"), 3: ("c2", 2, None)}
    # A restart with nothing new changes nothing.
    again = {r.item_id: (r.item_name, r.quantity_in_stock, r.item_type)
             for r in jobs.item_upsert_stream(spark, base, landing, table, ckpt, compact_every=compact_every).collect()}
    assert again == got


def test_report_embedding_sink_is_exactly_once(spark, scratch):
    schema = ("report_id bigint, shipment_id bigint, report_text string, report_date timestamp_ntz, "
              "submitted_by string, report_text_vector array<float>")
    landing, sink, ckpt = (os.path.join(scratch, d) for d in ("landing", "sink", "ckpt"))
    for i in range(3):
        _write(spark, [(i * 10 + j, 1, f"made-up report {i} {j}", None, "x", None) for j in range(3)], schema, landing)
        out = jobs.report_embedding_stream(spark, landing, sink, ckpt)
    out = jobs.report_embedding_stream(spark, landing, sink, ckpt)
    ids = [r.report_id for r in out.collect()]
    assert sorted(ids) == sorted(i * 10 + j for i in range(3) for j in range(3))


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.supplier_id: r for r in reports.approx_delivery_delay_quantiles(spark, root).collect()}
    d = reports.delivered_orders(spark, root).where(F.col("supplier_id").isNotNull())
    per = d.groupBy("supplier_id").agg(F.sort_array(F.collect_list("days_late")).alias("v")).collect()
    for r in per:
        v, g = r.v, got[r.supplier_id]
        assert g.delivered == len(v)
        tol = max(1, int(0.01 * len(v)))
        for q, val in ((0.5, g.p50_days_late), (0.9, g.p90_days_late)):
            target = int(np.ceil(q * len(v)))
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert any(abs(rk - target) <= tol for rk in ranks), (r.supplier_id, q)


def test_approx_distinct_items_within_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r.supplier_id: r for r in reports.approx_distinct_items_per_supplier(spark, root).collect()}
    orders = read_table(spark, root, "purchase_orders").select("order_id", "supplier_id")
    lines = read_table(spark, root, "order_lines").where(F.col("item_id").isNotNull())
    exact = lines.join(orders, "order_id").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("item_id").alias("n")).collect()
    within = 0
    for r in exact:
        g = got[r.supplier_id]
        assert g.lines == r.lines
        err = abs(g.distinct_items - r.n) / r.n
        assert err <= 0.05
        within += err <= 0.02
    assert within >= 0.95 * len(exact)


def test_order_item_components_match_union_find(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.item_id: r.component_id for r in graph_queries.order_item_components(spark, root).collect()}
    rows = pq.read_table(os.path.join(root, "order_lines.parquet"), columns=["order_id", "item_id"]).to_pylist()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        i = r["item_id"]
        if i is None:
            continue
        parent.setdefault(i, i)
        o = r["order_id"]
        if o is None:
            continue
        if o in first:
            a, b = find(first[o]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[o] = i
    comp = {}
    for i in parent:
        comp.setdefault(find(i), []).append(i)
    want = {i: min(members) for members in comp.values() for i in members}
    assert got == want


def test_backfill_resumes_without_redoing_committed_buckets(spark, scratch):
    from chainlens.operators.embedding import backfill_restartable

    # Made-up maintenance notes; half already carry a vector.
    rows = [(i, f"made-up note {i} pump seal", [1.0, 0.0] if i % 2 else None) for i in range(40)]
    df = spark.createDataFrame(rows, "log_id bigint, log_text string, log_text_vector array<float>")
    out = os.path.join(scratch, "bf")
    first = {r.log_id: (r.log_text_vector, r.filled) for r in backfill_restartable(df, "log_id", "log_text",
                                                                                    "log_text_vector", out, 4).collect()}
    stamps = {d: os.path.getmtime(os.path.join(out, "done", d, "_SUCCESS"))
              for d in os.listdir(os.path.join(out, "done"))}
    again = {r.log_id: (r.log_text_vector, r.filled) for r in backfill_restartable(df, "log_id", "log_text",
                                                                                    "log_text_vector", out, 4).collect()}
    assert again == first and len(first) == 40
    assert all(os.path.getmtime(os.path.join(out, "done", d, "_SUCCESS")) == t for d, t in stamps.items())
    assert all(first[i][0] == [1.0, 0.0] and not first[i][1] for i in range(1, 40, 2))
    assert all(first[i][1] and len(first[i][0]) == 64 for i in range(0, 40, 2))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_daily_review_counts_keep_calendar_days(spark, data_dir, scratch, zone):
    from chainlens.sources import read_table
    from chainlens.streaming.jobs import daily_review_counts_stream

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        reviews = read_table(spark, os.path.join(data_dir, "sf0.001"), "supplier_reviews")
        reviews.write.parquet(f"{scratch}/in")
        got = daily_review_counts_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/state", state_partitions=2)
        want = reviews.where("supplier_id IS NOT NULL AND review_date IS NOT NULL").groupBy(
            "supplier_id", F.to_date("review_date").alias("day")).agg(F.count("*").alias("reviews"), F.avg(F.col("rating").cast("double")))
        rounded = lambda df: sorted((r[0], r[1], r[2], None if r[3] is None else round(r[3], 9)) for r in df.collect())
        assert rounded(got) == rounded(want)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
