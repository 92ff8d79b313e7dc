"""Publishing the standard rankings: run them all, write each to its own folder.

A run writes every result under ``out_dir/runs/<run id>/<query>``; only when
all have been written is ``out_dir/CURRENT`` replaced with the new run id, so
readers never see a mix of old and new results. The run id names the state of the
input files and a number: a stopped run over the same input goes on, and after a
complete one every query runs again.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.plans import graph_queries, rankings, search_queries
from chainlens.session import committed, finish_run, input_id, open_run, work_dir

STANDARD_QUERIES = {
    "nearest_shipment_report": search_queries.nearest_shipment_report,
    "nearest_supplier_review": search_queries.nearest_supplier_review,
    "hybrid_review_search": search_queries.hybrid_review_search,
    "item_edge_counts": graph_queries.item_edge_counts,
    "reliable_suppliers": rankings.reliable_suppliers,
    "heavy_item_suppliers": rankings.heavy_item_suppliers,
    "light_item_suppliers": rankings.light_item_suppliers,
    "reliable_suppliers_with_items": rankings.reliable_suppliers_with_items,
    "heavy_fast_suppliers": rankings.heavy_fast_suppliers,
    "supplier_delay_consistency": rankings.supplier_delay_consistency,
    "lowest_stock_items": rankings.lowest_stock_items,
    "highest_stock_items": rankings.highest_stock_items,
    "warehouse_on_hand": rankings.warehouse_on_hand,
    "heavy_fast_warehouses": rankings.heavy_fast_warehouses,
    "medium_goods_reliability": rankings.medium_goods_reliability,
    "expedite_heavy_skus": rankings.expedite_heavy_skus,
}


#: Every table that a standard query reads.
TABLES_READ = ("suppliers", "stock_items", "warehouses", "supplier_reviews", "shipment_reports", "user_questions",
               "purchase_orders", "order_lines", "maintenance_logs")


def _replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Puts ``text`` at ``path`` in one step: a reader finds the old text or the new one, never none."""
    jvm = spark.sparkContext._jvm
    target, draft = (jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.{uuid.uuid4().hex[:8]}"))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = target.getFileSystem(conf).create(draft, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    files.rename(files.makeQualified(draft), files.makeQualified(target), how)


def publish_rankings_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Publishes under ``out_dir``; a run that was stopped goes on with the queries it had not written."""
    state = input_id(spark, root, TABLES_READ)
    run_id = f"{state}/{open_run(spark, os.path.join(out_dir, 'runs', state))}"
    run_dir = os.path.join(out_dir, "runs", run_id)

    def write(item):
        name, fn = item
        if not committed(spark, os.path.join(run_dir, name)):
            fn(spark, root).write.mode("overwrite").parquet(os.path.join(run_dir, name))

    # Independent queries: their jobs run side by side; any failure stops the switch below.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, STANDARD_QUERIES.items()))
    _replace_text(spark, os.path.join(out_dir, "CURRENT"), run_id)
    finish_run(spark, run_dir)
    counts = [spark.read.parquet(os.path.join(run_dir, n)).groupBy().agg(
        F.lit(n).alias("query_name"), F.count(F.lit(1)).alias("result_rows")) for n in STANDARD_QUERIES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def publish_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Run the sixteen standard search, graph and ranking queries, publish them, and report row counts.

    Results of one input folder always go to the same place, so that a stopped run resumes.
    """
    place = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:12]
    return publish_rankings_to(spark, root, work_dir(spark, "publish_rankings", place))
