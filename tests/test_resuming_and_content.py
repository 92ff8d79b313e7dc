"""Jobs that resume or replace stored results, and the content of jobs that SQL does not state."""

import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.operators.broadcast import checked_broadcast
from chainlens.plans import embedding_jobs, models, publish
from chainlens.sources import read_table
from chainlens.sources.tables import TABLES
from chainlens.streaming import jobs


def _current(folder):
    with open(os.path.join(folder, "CURRENT")) as f:
        return f.read()


def test_publishing_resumes_and_keeps_old_results_until_complete(spark, data_dir, scratch, monkeypatch):
    root, out, ran = os.path.join(scratch, "in"), os.path.join(scratch, "out"), []
    os.makedirs(root)
    for name in publish.TABLES_READ:
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", root)

    def counted(name, rows):
        def query(spark, root):
            ran.append(name)
            if rows is None:
                raise RuntimeError("stopped for the test")
            return spark.range(rows)
        return query

    monkeypatch.setattr(publish, "STANDARD_QUERIES", {"a": counted("a", 2), "b": counted("b", 3)})
    assert {tuple(r) for r in publish.publish_rankings_to(spark, root, out).collect()} == {("a", 2), ("b", 3)}
    first = _current(out)
    publish.publish_rankings_to(spark, root, out)
    assert sorted(ran) == ["a", "a", "b", "b"] and _current(out) != first  # a complete run is not taken up again
    first = _current(out)

    suppliers = spark.read.parquet(f"{data_dir}/sf0.001/suppliers.parquet").limit(5)
    suppliers.write.mode("overwrite").parquet(f"{root}/suppliers.parquet")
    ran.clear()
    monkeypatch.setattr(publish, "STANDARD_QUERIES", {"a": counted("a", 4), "b": counted("b", None)})
    with pytest.raises(RuntimeError):
        publish.publish_rankings_to(spark, root, out)
    assert _current(out) == first and spark.read.parquet(f"{out}/runs/{first}/a").count() == 2
    monkeypatch.setattr(publish, "STANDARD_QUERIES", {"a": counted("a", 9), "b": counted("b", 5)})
    assert {tuple(r) for r in publish.publish_rankings_to(spark, root, out).collect()} == {("a", 4), ("b", 5)}
    assert _current(out) != first and ran.count("a") == 1


def test_backfill_resumes_only_stopped_runs(spark, data_dir, monkeypatch):
    used, stop = [], [True, False, False, False]

    def backfill(spark, logs, folder):
        used.append(folder)
        if stop[len(used) - 1]:
            raise RuntimeError("stopped for the test")
        return logs.withColumn("filled", F.lit(False))

    monkeypatch.setattr(embedding_jobs, "embed_missing_vectors_to", backfill)
    with pytest.raises(RuntimeError):
        embedding_jobs.embed_missing_vectors(spark, f"{data_dir}/sf0.001")
    for size in ("sf0.001", "sf0.001", "sf0.01"):
        embedding_jobs.embed_missing_vectors(spark, f"{data_dir}/{size}")
    assert used[0] == used[1] and len(set(used[1:])) == 3


def test_review_statistics_over_batches_and_restarts(spark, data_dir, scratch):
    reviews = read_table(spark, f"{data_dir}/sf0.001", "supplier_reviews")
    landing, result, state = (os.path.join(scratch, d) for d in ("in", "out", "state"))
    for part in range(3):
        reviews.where(F.pmod("review_id", F.lit(3)) == part).repartition(2).write.mode("append").parquet(landing)
        got = jobs.review_stats_stream(spark, landing, result, state, max_files=1, state_partitions=2)
    label = F.lower(F.trim("transit_delay_category"))
    want = reviews.where("supplier_id IS NOT NULL").groupBy("supplier_id").agg(
        F.count("*"), F.count("rating"), F.avg(F.col("rating").cast("double")),
        *[F.count_if(F.coalesce(label == f"{x} delay", F.lit(False))) for x in ("low", "medium", "high")])

    def rounded(df):
        return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())

    assert rounded(got) == rounded(want)
    updates = spark.read.parquet(result).groupBy("batch_id").count().collect()
    assert len(updates) == 6 and min(r["count"] for r in updates) < got.count()  # a batch stores only what it touched


def _stored(spark, root, table, rows):
    """A table with the given columns filled and the others NULL."""
    schema = TABLES[table].schema
    full = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{root}/{table}.parquet")


def test_review_models_recover_held_out_answers(spark, scratch):
    # Made-up reviews: one block of components tells the delay, another component the rating.
    from decimal import Decimal

    rng, rows, truth = np.random.default_rng(3), [], {}
    for i in range(400):
        delay, stars = i % 3, int(rng.integers(0, 11)) / 2
        v = rng.normal(0, 0.05, 64)
        v[delay * 4 : delay * 4 + 4] += 1.0
        v[40] = stars / 2
        truth[i] = (["low delay", "medium delay", "high delay"][delay], stars)
        hidden = i % 5 == 0
        rows.append({"review_id": i, "supply_review_vector": [float(x) for x in v], "rating": None if hidden else Decimal(str(stars)),
                     "transit_delay_category": "no delay" if hidden else f" {truth[i][0].upper()} "})
    _stored(spark, scratch, "supplier_reviews", rows)
    labels = models.delay_category_classifier(spark, scratch).collect()
    assert {r.review_id for r in labels} == set(range(0, 400, 5))
    assert np.mean([r.predicted_category == truth[r.review_id][0] for r in labels]) > 0.95
    ratings = models.rating_from_review_model(spark, scratch).collect()
    assert {r.review_id for r in ratings} == set(range(0, 400, 5))
    assert np.mean([abs(r.predicted_rating - truth[r.review_id][1]) for r in ratings]) < 0.4


def test_late_risk_ranks_unreliable_suppliers_higher(spark, scratch):
    # Made-up orders: supplier 1 is late nine times in ten, supplier 2 once in ten.
    import datetime as dt

    day, rows = dt.date(2024, 1, 1), []
    for i in range(400):
        supplier, due = i % 2 + 1, day + dt.timedelta(days=10 + i % 7)
        late = (i // 2 % 10 != 0) if supplier == 1 else (i // 2 % 10 == 0)
        is_open = i >= 360
        rows.append({"order_id": i, "order_date": day, "expected_delivery": due, "supplier_id": supplier,
                     "status": "Pending" if is_open else "Delivered",
                     "actual_delivery": None if is_open else str(due + dt.timedelta(days=3 if late else -1))})
    _stored(spark, scratch, "purchase_orders", rows)
    risk = models.late_delivery_risk_model(spark, scratch).collect()
    assert {r.order_id for r in risk} == set(range(360, 400))
    assert min(r.late_risk for r in risk if r.supplier_id == 1) > 0.7 > 0.3 > max(r.late_risk for r in risk if r.supplier_id == 2)


def test_broadcast_needs_few_rows_and_few_bytes(spark):
    rows = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"))

    def hinted(**limits):
        return "ResolvedHint" in checked_broadcast(rows, **limits)._jdf.queryExecution().analyzed().toString()

    assert hinted() and not hinted(max_rows=99) and not hinted(max_bytes=50_000)
