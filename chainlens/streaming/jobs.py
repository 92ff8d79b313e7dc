"""The streaming jobs."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.encoder import hash_encode
from chainlens.functions.text import normalize_label
from chainlens.operators import maintenance
from chainlens.session import committed, ship_package
from chainlens.sources.tables import TABLES

ITEM_VALUES = ["item_name", "unit_price", "quantity_in_stock", "weight_category"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids of the committed versions of a versioned table (folders ``v=<id>`` with ``_SUCCESS``)."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(),
                                                                                                 "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    versions = [v for v in committed_versions(spark, table_dir) if before is None or v < before]
    return os.path.join(table_dir, f"v={versions[-1]}") if versions else None


def _stream(spark: SparkSession, table: str, landing: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TABLES[table].schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(landing)


def _run(writer, checkpoint: str, state_partitions: int | None = None) -> None:
    """Run a query over everything that has landed, then stop.

    ``state_partitions`` sets the number of state-store partitions of a new
    query (it is recorded in the checkpoint, so restarts keep it); by default
    the session's shuffle-partition setting applies.
    """
    spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key) if state_partitions else None
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if state_partitions:
            spark.conf.set(key, previous)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


# ---------------------------------------------------------------------------
# Item change feed merged into the catalog
# ---------------------------------------------------------------------------

def _winners(changes: DataFrame) -> DataFrame:
    """The latest change per item (changed_at, then change_id); repeated changes collapse."""
    return maintenance.latest_per_key(changes, "item_id", ["changed_at", "change_id"], ITEM_VALUES)


def item_upsert_stream(spark: SparkSession, base_items: DataFrame, landing: str, table_dir: str,
                       checkpoint: str, max_files: int | None = None, compact_every: int = 8) -> DataFrame:
    """Apply every change file that has landed to the stored catalog; return the current catalog.

    Each micro-batch stores only its own winning change per item
    (``table_dir/changes/batch=<id>``, rewritten whole if the batch is
    replayed), so a batch costs what its changes cost, not what the catalog
    costs. Every ``compact_every`` batches the winners so far are folded into
    a snapshot (``table_dir/snapshot/v=<id>``). The catalog is the base table
    upserted with the latest change per item over the snapshot and the newer
    batches; because the latest change always wins, a late change never
    overwrites a newer one, whatever order the batches arrive in. It is stored
    once for each run that brought changes, as ``table_dir/catalog/v=<last batch id>``.
    """
    changes_dir = os.path.join(table_dir, "changes")
    snapshots = os.path.join(table_dir, "snapshot")

    def merge(batch: DataFrame, batch_id: int) -> None:
        _winners(batch).write.mode("overwrite").parquet(os.path.join(changes_dir, f"batch={batch_id}"))
        if compact_every and (batch_id + 1) % compact_every == 0:
            _winners(current_winners(spark, table_dir, upto=batch_id)).write.mode("overwrite").parquet(
                os.path.join(snapshots, f"v={batch_id}"))

    _run(_stream(spark, "stock_item_changes", landing, max_files).writeStream.foreachBatch(merge), checkpoint)
    applied = _batches(spark, changes_dir)
    if not applied:
        return base_items
    catalog = os.path.join(table_dir, "catalog", f"v={applied[-1]}")
    if not committed(spark, catalog):
        current_catalog(spark, base_items, table_dir).write.mode("overwrite").parquet(catalog)
    return spark.read.schema(base_items.schema).parquet(catalog)


def _batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches stored in ``folder``, ascending."""
    fs, root = _fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(int(name[6:]) for name in names if name.startswith("batch="))


def current_winners(spark: SparkSession, table_dir: str, upto: int | None = None) -> DataFrame | None:
    """Latest change per item over the newest snapshot and the batches after it (up to ``upto``)."""
    snap = latest_version(spark, os.path.join(table_dir, "snapshot"),
                          before=None if upto is None else upto + 1)
    since = int(snap.rsplit("=", 1)[1]) if snap else -1
    changes = os.path.join(table_dir, "changes")
    newer = [b for b in _batches(spark, changes) if b > since and (upto is None or b <= upto)]
    frames = [spark.read.parquet(os.path.join(changes, f"batch={b}")) for b in newer] + ([spark.read.parquet(snap)] if snap else [])
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def current_catalog(spark: SparkSession, base_items: DataFrame, table_dir: str) -> DataFrame:
    """The base catalog with the winning change of every item applied (new items added)."""
    changes = current_winners(spark, table_dir)
    if changes is None:
        return base_items
    return maintenance.upsert(base_items, _winners(changes), "item_id", ITEM_VALUES).select(*base_items.columns)


# ---------------------------------------------------------------------------
# Review statistics
# ---------------------------------------------------------------------------

def review_stats_stream(spark: SparkSession, landing: str, result_dir: str, checkpoint: str,
                        max_files: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Running per-supplier review count, rated count, mean rating and delay-label mix.

    The aggregation state lives in the checkpoint, so a restart resumes the
    running totals without counting a file twice. Each batch stores the totals of
    the suppliers it touched (a replayed batch rewrites its own folder), and a
    supplier's current totals are those of the latest batch that holds it.
    """
    reviews = _stream(spark, "supplier_reviews", landing, max_files).where(F.col("supplier_id").isNotNull())
    label = normalize_label("transit_delay_category")
    stats = reviews.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
        F.count(F.when(label == "low delay", 1)).alias("low"),
        F.count(F.when(label == "medium delay", 1)).alias("medium"),
        F.count(F.when(label == "high delay", 1)).alias("high"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            os.path.join(result_dir, f"batch={batch_id}"))

    _run(stats.writeStream.outputMode("update").foreachBatch(store), checkpoint, state_partitions)
    totals = ["reviews", "rated", "rating_sum", "low", "medium", "high"]
    out = maintenance.latest_per_key(spark.read.parquet(result_dir), "supplier_id", ["batch_id"], totals)
    return out.select("supplier_id", "reviews", "rated",
                      F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"),
                      "low", "medium", "high")


def daily_review_counts_stream(spark: SparkSession, landing: str, result_dir: str, checkpoint: str,
                               max_files: int | None = None, lateness: str | None = None,
                               state_partitions: int | None = None) -> DataFrame:
    """Daily review counts and mean rating per supplier, late reviews counted in their own day.

    Groups are keyed by event day. Without ``lateness`` every (supplier, day)
    group stays in the state store, so a review counts however late it
    arrives; when arrival lateness is known to be bounded, ``lateness`` sets a
    watermark that lets old days leave the state. Each batch's updated groups
    are stored per batch id (a replayed batch rewrites its own folder).
    """
    reviews = _stream(spark, "supplier_reviews", landing, max_files).where(
        F.col("supplier_id").isNotNull() & F.col("review_date").isNotNull())
    # the start of the calendar day as if in UTC, so that the session's zone never moves a review
    reviews = reviews.withColumn("event_ts", F.timestamp_seconds(F.unix_date(F.to_date("review_date")).cast("long") * 86400))
    if lateness:
        reviews = reviews.withWatermark("event_ts", lateness)
    daily = reviews.groupBy(
        "supplier_id", F.window("event_ts", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"))

    def store(batch: DataFrame, batch_id: int) -> None:
        upd = batch.select("supplier_id", F.date_from_unix_date((F.unix_seconds("w.start") / 86400).cast("int")).alias("day"), "reviews", "rated",
                           "rating_sum", F.lit(batch_id).cast("bigint").alias("batch_id"))
        upd.write.mode("overwrite").parquet(os.path.join(result_dir, f"batch={batch_id}"))

    _run(daily.writeStream.outputMode("update").foreachBatch(store), checkpoint, state_partitions)
    # Each batch stored the groups it updated, with totals from the state store;
    # a group's current totals are those of the latest batch that touched it.
    updates = spark.read.parquet(result_dir)
    latest = maintenance.latest_per_key(
        updates.withColumn("__key", F.struct("supplier_id", "day")), "__key", ["batch_id"],
        ["supplier_id", "day", "reviews", "rated", "rating_sum"])
    return latest.select("supplier_id", "day", "reviews",
                         F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"))


# ---------------------------------------------------------------------------
# Embedding reports as they arrive
# ---------------------------------------------------------------------------

def report_embedding_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                            max_files: int | None = None) -> DataFrame:
    """Embed arriving shipment reports and append them to a Parquet sink, exactly once.

    The file sink records every committed batch in its own log, so files from
    an interrupted batch are never read and a restarted query resumes from the
    checkpoint without duplicates.
    """
    reports = _stream(spark, "shipment_reports", landing, max_files)
    out = reports.select("report_id", "shipment_id", "report_date",
                         hash_encode(F.col("report_text")).alias("report_text_vector"))
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink)


# ---------------------------------------------------------------------------
# Orders by status
# ---------------------------------------------------------------------------

STATUS_CHANGES = "status_change_id bigint, order_id bigint, changed_at timestamp_ntz, status string"


def order_status_stream(spark: SparkSession, orders: DataFrame, landing: str, result_dir: str, checkpoint: str,
                        max_files: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Follow every status change that has landed; return the number of orders in each current status.

    The state of an order is its changes, each with the time of the batch that brought it, so late and
    repeated changes alter nothing and the status before this batch is known. Each batch stores how many
    orders each status gained or lost (``result_dir/batch=<id>``, rewritten whole if the batch is replayed);
    the counts are those of ``orders`` plus all such moves.
    """
    reader = spark.readStream.schema(STATUS_CHANGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    start = orders.select("order_id", normalize_label("status").alias("old"))
    first = start.groupBy("order_id").agg(F.max("old").alias("old"), F.lit(True).alias("known"))
    now = F.current_timestamp()  # one value for all rows of a batch, also when it is replayed
    changes = reader.parquet(landing).withColumns({"status": normalize_label("status"), "arrived": now}).groupBy("order_id").agg(
        F.collect_set(F.struct("changed_at", "status_change_id", "status", "arrived")).alias("changes"))
    latest = changes.withColumn("now", now).select(
        "order_id", F.array_max("changes")["status"].alias("status"),
        F.array_max(F.filter("changes", lambda c: c["arrived"] != F.col("now"))).alias("before"))

    def store(batch: DataFrame, batch_id: int) -> None:
        left = F.when(F.col("before").isNotNull(), F.col("before.status")).otherwise(F.col("old"))
        leaves = F.col("before").isNotNull() | F.col("known").isNotNull()
        moves = batch.join(first, "order_id", "left").select(F.inline(F.array(
            F.struct("status", F.lit(1).alias("orders")),
            F.struct(left.alias("status"), F.when(leaves, -1).otherwise(0).alias("orders")))))
        moves.groupBy("status").agg(F.sum("orders").alias("orders")).write.mode("overwrite").parquet(os.path.join(result_dir, f"batch={batch_id}"))

    _run(latest.writeStream.outputMode("update").foreachBatch(store), checkpoint, state_partitions)
    moved = spark.read.schema("status string, orders bigint, batch bigint").parquet(result_dir).select("status", "orders")
    counts = start.groupBy(F.col("old").alias("status")).agg(F.count(F.lit(1)).alias("orders")).unionByName(moved)
    return counts.groupBy("status").agg(F.sum("orders").alias("orders")).where("orders != 0")


# ---------------------------------------------------------------------------
# Shipments and their first report
# ---------------------------------------------------------------------------

def shipment_follow_up_stream(spark: SparkSession, shipments: str, reports: str, result_dir: str, checkpoint: str,
                              max_files: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Every shipment that has landed with its first report since dispatch, and after how many days that was filed.

    Both tables arrive as streams, in any order. The state keeps, for each shipment, its row and the times of
    its reports: one that comes years late still counts, so nothing expires. Each batch stores the
    shipments that it changed (a replayed batch rewrites its own folder); one without a report appears as
    soon as it arrives, and again when its first report is known or an earlier one turns up.
    """
    sent = _stream(spark, "shipments", shipments, max_files).where("shipment_id is not null").select(
        "shipment_id", F.struct("warehouse_id", "shipment_date").alias("shipment"))
    filed = _stream(spark, "shipment_reports", reports, max_files).where("shipment_id is not null and report_date is not null").select(
        "shipment_id", F.struct("report_date", "report_id").alias("report"))
    known = sent.unionByName(filed, allowMissingColumns=True).groupBy("shipment_id").agg(
        F.max("shipment").alias("shipment"), F.collect_set("report").alias("reports"))
    since = F.filter("reports", lambda r: F.to_date(r["report_date"]) >= F.col("shipment.shipment_date"))
    rows = known.where("shipment is not null").select("shipment_id", "shipment.*", F.array_min(since).alias("first"))
    rows = rows.select("shipment_id", "warehouse_id", "shipment_date", F.col("first.report_id").alias("first_report_id"),
                       F.datediff(F.to_date("first.report_date"), "shipment_date").alias("lag_days"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(os.path.join(result_dir, f"batch={batch_id}"))

    _run(rows.writeStream.outputMode("update").foreachBatch(store), checkpoint, state_partitions)
    values = [c for c in rows.columns if c != "shipment_id"]
    return maintenance.latest_per_key(spark.read.parquet(result_dir), "shipment_id", ["batch_id"], values).select(rows.columns)
