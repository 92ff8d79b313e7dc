"""Operational reports over orders, stock, maintenance, shipments and reviews.

All are plain aggregations and joins. Where a table may hold exact repeated
rows (order lines), they are collapsed first. Aggregations run partial-then-
final, so a hot key (a supplier or item holding a large share of rows) is
pre-combined on every input partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.dates import parse_date_text
from chainlens.functions.text import collapse_ws, normalize_label, strip_ws
from chainlens.operators.distinct import distinct_rows
from chainlens.plans.sqltext import norm_label, parsed_day, trim_ws
from chainlens.sources import read_table

OPEN_STATUSES = ("pending", "shipped", "in transit")


def distinct_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with exact repeated rows counted once."""
    return distinct_rows(read_table(spark, root, "order_lines"))


def delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders with an expected date and a parsable actual delivery day, with ``days_late``."""
    orders = read_table(spark, root, "purchase_orders")
    actual = parse_date_text(F.col("actual_delivery")).getField("day")
    return (orders.withColumn("actual_day", actual)
            .where(F.col("expected_delivery").isNotNull() & F.col("actual_day").isNotNull())
            .withColumn("days_late", F.datediff("actual_day", "expected_delivery")))


def warehouse_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Per warehouse: stock held across its stock levels against its capacity."""
    levels = read_table(spark, root, "stock_levels").groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("level_rows"), F.sum("quantity_in_stock").alias("held"))
    wh = read_table(spark, root, "warehouses").select("warehouse_id", "capacity")
    j = wh.join(levels, "warehouse_id", "left")
    held = F.coalesce(F.col("held"), F.lit(0)).cast("decimal(38,4)")
    cap = F.col("capacity")
    return j.select(
        "warehouse_id", "capacity", F.coalesce(F.col("level_rows"), F.lit(0)).alias("level_rows"),
        held.alias("held"),
        F.when(cap.isNotNull() & (cap != 0), held.cast("double") / cap.cast("double")).alias("utilization"))


def items_without_activity(spark: SparkSession, root: str) -> DataFrame:
    """Catalog items that appear in no order line, stock level or maintenance log."""
    used = (read_table(spark, root, "order_lines").select("item_id")
            .unionByName(read_table(spark, root, "stock_levels").select("item_id"))
            .unionByName(read_table(spark, root, "maintenance_logs").select("item_id"))
            .where(F.col("item_id").isNotNull()).distinct())
    items = read_table(spark, root, "stock_items").select("item_id", "item_name", "supplier_id", "quantity_in_stock")
    return items.join(used, "item_id", "left_anti")


def supplier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per supplier: items, reviews, mean rating, orders and on-time / late deliveries."""
    sup = read_table(spark, root, "suppliers").select("supplier_id", "supplier_name")
    items = read_table(spark, root, "stock_items").groupBy("supplier_id").agg(F.count(F.lit(1)).alias("item_count"))
    reviews = read_table(spark, root, "supplier_reviews").groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    orders = read_table(spark, root, "purchase_orders")
    day = parse_date_text(F.col("actual_delivery")).getField("day")
    exp = F.col("expected_delivery")
    orders = orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.when(day <= exp, 1)).alias("on_time_orders"),
        F.count(F.when(day > exp, 1)).alias("late_orders"))
    j = sup.join(items, "supplier_id", "left").join(reviews, "supplier_id", "left").join(orders, "supplier_id", "left")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return j.select("supplier_id", "supplier_name", z("item_count"), z("review_count"), "avg_rating",
                    z("order_count"), z("on_time_orders"), z("late_orders"))


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Items whose catalog stock differs from the sum of their stock levels."""
    levels = read_table(spark, root, "stock_levels").groupBy("item_id").agg(
        F.sum("quantity_in_stock").alias("level_sum"))
    items = read_table(spark, root, "stock_items").select("item_id", F.col("quantity_in_stock").alias("catalog_qty"))
    j = items.join(levels, "item_id", "left")
    level_qty = F.coalesce(F.col("level_sum"), F.lit(0)).cast("decimal(38,4)")
    out = j.select("item_id", "catalog_qty", level_qty.alias("level_qty"))
    out = out.where(F.col("catalog_qty").isNull() | (F.col("level_qty") != F.col("catalog_qty")))
    return out.withColumn("difference", (F.col("level_qty") - F.col("catalog_qty")).cast("decimal(38,4)"))


def open_order_demand(spark: SparkSession, root: str) -> DataFrame:
    """Items whose quantity on open orders exceeds the catalog stock (NULL stock counts as 0)."""
    orders = read_table(spark, root, "purchase_orders")
    open_orders = orders.where(normalize_label("status").isin(*OPEN_STATUSES)).select("order_id")
    lines = distinct_order_lines(spark, root).join(open_orders, "order_id", "left_semi")
    demand = lines.groupBy("item_id").agg(F.sum("quantity_ordered").cast("decimal(38,4)").alias("open_qty"))
    items = read_table(spark, root, "stock_items").select("item_id", "item_name", "quantity_in_stock")
    j = items.join(demand, "item_id")
    stock = F.coalesce(F.col("quantity_in_stock"), F.lit(0))
    return j.where(F.col("open_qty") > stock).select(
        "item_id", "item_name", "quantity_in_stock", "open_qty",
        (F.col("open_qty") - stock).cast("decimal(38,4)").alias("shortfall"))


def maintenance_overdue(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Items whose latest maintenance log says the next service was due before ``as_of``."""
    logs = read_table(spark, root, "maintenance_logs").where(
        F.col("item_id").isNotNull() & F.col("maintenance_date").isNotNull())
    latest = logs.groupBy("item_id").agg(
        F.max(F.struct("maintenance_date", "log_id", "next_service_date")).alias("last"))
    latest = latest.select("item_id", F.col("last.log_id").alias("last_log_id"),
                           F.col("last.maintenance_date").alias("last_maintenance_date"),
                           F.col("last.next_service_date").alias("next_service_date"))
    due = latest.where(F.col("next_service_date") < F.lit(as_of))
    items = read_table(spark, root, "stock_items").select("item_id", "item_name")
    return due.join(items, "item_id", "left").select(
        "item_id", "item_name", "last_log_id", "last_maintenance_date", "next_service_date",
        F.datediff(F.lit(as_of), F.col("next_service_date")).alias("days_overdue"))


def technician_workload(spark: SparkSession, root: str) -> DataFrame:
    """Logs written and distinct items serviced per technician and month."""
    logs = read_table(spark, root, "maintenance_logs").where(
        F.col("technician_id").isNotNull() & F.col("maintenance_date").isNotNull())
    return logs.groupBy("technician_id", F.trunc("maintenance_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("log_count"), F.countDistinct("item_id").alias("item_count"))


def maintenance_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per item: visits (distinct service days) and the mean and longest gap between them.

    Distinct days per item are bounded by the calendar, so the per-item window
    stays small even for an item with many logs.
    """
    days = read_table(spark, root, "maintenance_logs").where(
        F.col("item_id").isNotNull() & F.col("maintenance_date").isNotNull()
    ).select("item_id", F.col("maintenance_date").alias("d")).distinct()
    w = Window.partitionBy("item_id").orderBy("d")
    gaps = days.withColumn("gap", F.datediff("d", F.lag("d").over(w)))
    per = gaps.groupBy("item_id").agg(F.count(F.lit(1)).alias("visits"), F.min("d").alias("first"),
                                      F.max("d").alias("last"), F.max("gap").alias("max_gap_days"))
    mean_gap = F.when(F.col("visits") > 1,
                      F.datediff("last", "first").cast("double") / (F.col("visits") - 1))
    return per.select("item_id", "visits", mean_gap.alias("mean_gap_days"),
                      F.col("max_gap_days").cast("int"))


def shipment_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per origin warehouse and normalised status, with the latest shipment date."""
    ships = read_table(spark, root, "shipments")
    return ships.groupBy("warehouse_id", normalize_label("shipment_status").alias("status")).agg(
        F.count(F.lit(1)).alias("shipments"), F.max("shipment_date").alias("last_shipment_date"))


def report_lag_audit(spark: SparkSession, root: str) -> DataFrame:
    """Days from dispatch to report for each report, flagging reports filed before dispatch."""
    reports = read_table(spark, root, "shipment_reports").select("report_id", "shipment_id", "report_date")
    ships = read_table(spark, root, "shipments").select("shipment_id", "shipment_date")
    j = reports.join(ships, "shipment_id")
    lag = F.datediff(F.to_date("report_date"), F.col("shipment_date"))
    return j.select("report_id", "shipment_id", lag.alias("lag_days"), (lag < 0).alias("before_dispatch"))


def duplicate_supplier_names(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by two or more suppliers once case and white space are ignored."""
    sup = read_table(spark, root, "suppliers").select("supplier_id", collapse_ws(F.col("supplier_name")).alias("n"))
    sup = sup.where(F.col("n").isNotNull() & (F.col("n") != ""))
    g = sup.groupBy(F.col("n").alias("normalized_name")).agg(
        F.countDistinct("supplier_id").alias("supplier_count"),
        F.array_sort(F.collect_set("supplier_id")).alias("supplier_ids"))
    return g.where(F.col("supplier_count") >= 2)


def order_price_drift(spark: SparkSession, root: str, low: float = 0.8, high: float = 1.2) -> DataFrame:
    """Order lines priced more than 20% away from the item's list price."""
    lines = distinct_order_lines(spark, root).select("order_item_id", "item_id", "price_per_unit").distinct()
    items = read_table(spark, root, "stock_items").select("item_id", "unit_price")
    j = lines.join(items, "item_id").where(
        F.col("price_per_unit").isNotNull() & F.col("unit_price").isNotNull() & (F.col("unit_price") != 0))
    ratio = F.col("price_per_unit").cast("double") / F.col("unit_price").cast("double")
    return j.select("order_item_id", "item_id", "price_per_unit", "unit_price", ratio.alias("ratio")).where(
        (F.col("ratio") > high) | (F.col("ratio") < low))


def _lines_with_orders(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "purchase_orders").select(
        "order_id", "order_date", F.col("supplier_id").alias("order_supplier_id"))
    return distinct_order_lines(spark, root).join(orders, "order_id")


def monthly_order_volume(spark: SparkSession, root: str) -> DataFrame:
    """Ordered quantity, lines and orders per month and item type."""
    lines = _lines_with_orders(spark, root).where(F.col("order_date").isNotNull())
    items = read_table(spark, root, "stock_items").select("item_id", "item_type")
    j = lines.join(items, "item_id", "left")
    return j.groupBy(F.trunc("order_date", "month").alias("month"), "item_type").agg(
        F.sum("quantity_ordered").cast("decimal(38,4)").alias("total_qty"),
        F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"))


def supplier_spend(spark: SparkSession, root: str) -> DataFrame:
    """Purchase spend per order supplier and year, as an exact decimal."""
    lines = _lines_with_orders(spark, root).where(F.col("order_date").isNotNull())
    return lines.groupBy(F.col("order_supplier_id").alias("supplier_id"),
                         F.year("order_date").alias("year")).agg(
        F.sum(F.col("quantity_ordered") * F.col("price_per_unit")).cast("decimal(38,6)").alias("spend"),
        F.count(F.lit(1)).alias("lines"))


def supplier_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly mean rating per supplier and its change from the previous reviewed quarter."""
    rev = read_table(spark, root, "supplier_reviews").where(
        F.col("supplier_id").isNotNull() & F.col("review_date").isNotNull() & F.col("rating").isNotNull())
    q = rev.groupBy("supplier_id", F.trunc(F.to_date("review_date"), "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    w = Window.partitionBy("supplier_id").orderBy("quarter")
    return q.withColumn("change", F.col("avg_rating") - F.lag("avg_rating").over(w))


def contract_status(spark: SparkSession, root: str,
                    as_of: dt.datetime = dt.datetime(2025, 6, 30)) -> DataFrame:
    """Contract state of every supplier on ``as_of``, with days left for active contracts."""
    sup = read_table(spark, root, "suppliers")
    start, end = F.col("contract_start_date"), F.col("contract_end_date")
    at = F.lit(as_of).cast("timestamp_ntz")
    status = (F.when(start.isNull(), "unknown").when(end < start, "invalid").when(start > at, "not_started")
              .when(end.isNull(), "open_ended").when(end < at, "expired").otherwise("active"))
    days = F.when(status == "active", F.datediff(F.to_date(end), F.lit(as_of.date())))
    return sup.select("supplier_id", status.alias("status"), days.cast("int").alias("days_left"))


TEXT_COLUMNS = [("shipment_reports", "report_id", "report_text"),
                ("supplier_reviews", "review_id", "review_text"),
                ("maintenance_logs", "log_id", "log_text")]


def text_problem(text: Column, max_words: int = 1000) -> Column:
    """First problem of a free-text value: null, blank, placeholder, no_token or too_long."""
    stripped = strip_ws(text)
    return (F.when(text.isNull(), "null").when(stripped == "", "blank")
            .when(F.lower(stripped) == "n/a", "placeholder")
            .when(~text.rlike("[A-Za-z0-9]"), "no_token")
            .when(F.regexp_count(text, F.lit(r"\S+")) > max_words, "too_long"))


def text_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Free-text values that are missing, blank, placeholders, token-free or extremely long."""
    parts = []
    for table, key, col in TEXT_COLUMNS:
        t = read_table(spark, root, table)
        parts.append(t.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"),
                              text_problem(F.col(col)).alias("problem"),
                              F.length(col).cast("int").alias("n_chars")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("problem").isNotNull())


def top_items_per_month(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The five most ordered items by quantity in each month."""
    lines = _lines_with_orders(spark, root).where(F.col("item_id").isNotNull() & F.col("order_date").isNotNull())
    per = lines.groupBy(F.trunc("order_date", "month").alias("month"), "item_id").agg(
        F.coalesce(F.sum("quantity_ordered"), F.lit(0)).cast("decimal(38,4)").alias("qty"))
    w = Window.partitionBy("month").orderBy(F.col("qty").desc(), F.col("item_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "item_id", "qty")


def warehouse_stock_by_weight(spark: SparkSession, root: str) -> DataFrame:
    """Stock held per warehouse and normalised weight category."""
    levels = read_table(spark, root, "stock_levels").where(F.col("warehouse_id").isNotNull())
    items = read_table(spark, root, "stock_items").select("item_id", normalize_label("weight_category").alias("weight"))
    j = levels.join(items, "item_id")
    return j.groupBy("warehouse_id", "weight").agg(
        F.sum("quantity_in_stock").cast("decimal(38,4)").alias("held"), F.countDistinct("item_id").alias("items"))


def late_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered on time and late, and mean days late, per promised month."""
    d = delivered_orders(spark, root)
    return d.groupBy(F.trunc("expected_delivery", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("delivered"), F.count(F.when(F.col("days_late") > 0, 1)).alias("late"),
        F.count(F.when(F.col("days_late") <= 0, 1)).alias("on_time"),
        F.avg(F.col("days_late").cast("double")).alias("mean_days_late"),
        F.max("days_late").cast("int").alias("max_days_late"))


def approx_delivery_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of days late per supplier (rank error <= 1/accuracy)."""
    d = delivered_orders(spark, root).where(F.col("supplier_id").isNotNull())
    q = d.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.percentile_approx("days_late", [0.5, 0.9], accuracy).alias("q"))
    return q.select("supplier_id", "delivered", F.col("q")[0].cast("int").alias("p50_days_late"),
                    F.col("q")[1].cast("int").alias("p90_days_late"))


def approx_distinct_items_per_supplier(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Lines and approximate distinct items per order supplier (HyperLogLog++, relative sd ``rsd``)."""
    orders = read_table(spark, root, "purchase_orders").select("order_id", "supplier_id")
    lines = read_table(spark, root, "order_lines").where(F.col("item_id").isNotNull()).select("order_id", "item_id")
    j = lines.join(orders, "order_id")
    return j.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("lines"),
                                        F.approx_count_distinct("item_id", rsd).alias("distinct_items"))


PROBLEM_STATUSES = ("delayed", "returned", "lost")


def supplier_lead_time_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean promised lead time (expected minus order day) per supplier and quarter, and its change.

    Shows suppliers stretching their promises. Orders need a supplier and both
    dates; the change is against the supplier's previous quarter with orders.
    """
    orders = read_table(spark, root, "purchase_orders").where(
        F.col("supplier_id").isNotNull() & F.col("order_date").isNotNull() & F.col("expected_delivery").isNotNull())
    q = orders.groupBy("supplier_id", F.trunc("order_date", "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.datediff("expected_delivery", "order_date").cast("double")).alias("mean_lead_days"))
    w = Window.partitionBy("supplier_id").orderBy("quarter")
    return q.withColumn("change", F.col("mean_lead_days") - F.lag("mean_lead_days").over(w))


def warehouse_shipment_problem_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per origin warehouse and month: shipments and the share delayed, returned or lost.

    Status labels are trimmed and lower-cased first; shipments without a
    warehouse or date are left out.
    """
    ships = read_table(spark, root, "shipments").where(
        F.col("warehouse_id").isNotNull() & F.col("shipment_date").isNotNull())
    bad = normalize_label("shipment_status").isin(*PROBLEM_STATUSES)
    g = ships.groupBy("warehouse_id", F.trunc("shipment_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("shipments"), F.count(F.when(bad, 1)).alias("problems"))
    return g.withColumn("problem_rate", F.col("problems").cast("double") / F.col("shipments"))


# ---------------------------------------------------------------------------
# The same reports stated in DuckDB SQL (test oracles)
# ---------------------------------------------------------------------------

_DELIVERED = f"""SELECT *, datediff('day', expected_delivery, day) AS days_late FROM (
  SELECT *, {parsed_day('actual_delivery')} AS day FROM purchase_orders)
  WHERE expected_delivery IS NOT NULL AND day IS NOT NULL"""

_LINES_WITH_ORDERS = """SELECT l.*, o.order_date, o.supplier_id AS order_supplier_id
  FROM (SELECT DISTINCT * FROM order_lines) l JOIN purchase_orders o ON l.order_id = o.order_id"""

WAREHOUSE_UTILIZATION_SQL = """
SELECT w.warehouse_id, w.capacity, coalesce(l.level_rows, 0) AS level_rows,
       CAST(coalesce(l.held, 0) AS DECIMAL(38,4)) AS held,
       CASE WHEN w.capacity IS NULL OR w.capacity = 0 THEN NULL
            ELSE CAST(coalesce(l.held, 0) AS DOUBLE) / CAST(w.capacity AS DOUBLE) END AS utilization
FROM warehouses w LEFT JOIN (SELECT warehouse_id, count(*) AS level_rows, sum(quantity_in_stock) AS held
                             FROM stock_levels GROUP BY warehouse_id) l ON l.warehouse_id = w.warehouse_id"""

ITEMS_WITHOUT_ACTIVITY_SQL = """
SELECT item_id, item_name, supplier_id, quantity_in_stock FROM stock_items i
WHERE NOT EXISTS (SELECT 1 FROM order_lines o WHERE o.item_id = i.item_id)
  AND NOT EXISTS (SELECT 1 FROM stock_levels s WHERE s.item_id = i.item_id)
  AND NOT EXISTS (SELECT 1 FROM maintenance_logs m WHERE m.item_id = i.item_id)"""

SUPPLIER_SCORECARD_SQL = f"""
WITH d AS (SELECT supplier_id, expected_delivery, {parsed_day('actual_delivery')} AS day FROM purchase_orders)
SELECT s.supplier_id, s.supplier_name,
  (SELECT count(*) FROM stock_items i WHERE i.supplier_id = s.supplier_id) AS item_count,
  (SELECT count(*) FROM supplier_reviews r WHERE r.supplier_id = s.supplier_id) AS review_count,
  (SELECT avg(CAST(rating AS DOUBLE)) FROM supplier_reviews r WHERE r.supplier_id = s.supplier_id) AS avg_rating,
  (SELECT count(*) FROM purchase_orders o WHERE o.supplier_id = s.supplier_id) AS order_count,
  (SELECT count(*) FROM d WHERE d.supplier_id = s.supplier_id AND d.day <= d.expected_delivery) AS on_time_orders,
  (SELECT count(*) FROM d WHERE d.supplier_id = s.supplier_id AND d.day > d.expected_delivery) AS late_orders
FROM suppliers s"""

STOCK_RECONCILIATION_SQL = """
WITH t AS (
  SELECT i.item_id, i.quantity_in_stock AS catalog_qty,
         CAST(coalesce((SELECT sum(quantity_in_stock) FROM stock_levels s WHERE s.item_id = i.item_id), 0)
              AS DECIMAL(38,4)) AS level_qty
  FROM stock_items i)
SELECT item_id, catalog_qty, level_qty, CAST(level_qty - catalog_qty AS DECIMAL(38,4)) AS difference
FROM t WHERE catalog_qty IS NULL OR level_qty <> catalog_qty"""

OPEN_ORDER_DEMAND_SQL = f"""
WITH d AS (SELECT item_id, sum(quantity_ordered) AS open_qty
           FROM (SELECT DISTINCT * FROM order_lines) l
           WHERE l.order_id IN (SELECT order_id FROM purchase_orders
                                WHERE {norm_label('status')} IN ('pending', 'shipped', 'in transit'))
           GROUP BY item_id)
SELECT i.item_id, i.item_name, i.quantity_in_stock, CAST(d.open_qty AS DECIMAL(38,4)) AS open_qty,
       CAST(d.open_qty - coalesce(i.quantity_in_stock, 0) AS DECIMAL(38,4)) AS shortfall
FROM stock_items i JOIN d ON d.item_id = i.item_id
WHERE d.open_qty > coalesce(i.quantity_in_stock, 0)"""

MAINTENANCE_OVERDUE_SQL = """
WITH ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY maintenance_date DESC, log_id DESC) AS rn
                FROM maintenance_logs WHERE item_id IS NOT NULL AND maintenance_date IS NOT NULL)
SELECT r.item_id, i.item_name, r.log_id AS last_log_id, r.maintenance_date AS last_maintenance_date,
       r.next_service_date, datediff('day', r.next_service_date, DATE '2025-12-31') AS days_overdue
FROM ranked r LEFT JOIN stock_items i ON i.item_id = r.item_id
WHERE r.rn = 1 AND r.next_service_date < DATE '2025-12-31'"""

TECHNICIAN_WORKLOAD_SQL = """
SELECT technician_id, CAST(date_trunc('month', maintenance_date) AS DATE) AS month, count(*) AS log_count,
       count(DISTINCT item_id) AS item_count
FROM maintenance_logs WHERE technician_id IS NOT NULL AND maintenance_date IS NOT NULL GROUP BY 1, 2"""

MAINTENANCE_INTERVAL_STATS_SQL = """
WITH d AS (SELECT DISTINCT item_id, maintenance_date AS d FROM maintenance_logs
           WHERE item_id IS NOT NULL AND maintenance_date IS NOT NULL),
g AS (SELECT item_id, d, datediff('day', lag(d) OVER (PARTITION BY item_id ORDER BY d), d) AS gap FROM d)
SELECT item_id, count(*) AS visits, avg(gap) AS mean_gap_days, CAST(max(gap) AS INT) AS max_gap_days
FROM g GROUP BY item_id"""

SHIPMENT_STATUS_SUMMARY_SQL = f"""
SELECT warehouse_id, {norm_label('shipment_status')} AS status, count(*) AS shipments,
       max(shipment_date) AS last_shipment_date
FROM shipments GROUP BY 1, 2"""

REPORT_LAG_AUDIT_SQL = """
SELECT r.report_id, r.shipment_id, datediff('day', s.shipment_date, CAST(r.report_date AS DATE)) AS lag_days,
       datediff('day', s.shipment_date, CAST(r.report_date AS DATE)) < 0 AS before_dispatch
FROM shipment_reports r JOIN shipments s ON s.shipment_id = r.shipment_id"""

DUPLICATE_SUPPLIER_NAMES_SQL = f"""
WITH n AS (SELECT supplier_id, regexp_replace(lower({trim_ws('supplier_name')}), '\\s+', ' ', 'g') AS n
           FROM suppliers)
SELECT n AS normalized_name, count(DISTINCT supplier_id) AS supplier_count,
       list(DISTINCT supplier_id ORDER BY supplier_id) AS supplier_ids
FROM n WHERE n IS NOT NULL AND n <> '' GROUP BY n HAVING count(DISTINCT supplier_id) >= 2"""

ORDER_PRICE_DRIFT_SQL = """
SELECT * FROM (
  SELECT DISTINCT l.order_item_id, l.item_id, l.price_per_unit, i.unit_price,
         CAST(l.price_per_unit AS DOUBLE) / CAST(i.unit_price AS DOUBLE) AS ratio
  FROM order_lines l JOIN stock_items i ON i.item_id = l.item_id
  WHERE l.price_per_unit IS NOT NULL AND i.unit_price IS NOT NULL AND i.unit_price <> 0)
WHERE ratio > 1.2 OR ratio < 0.8"""

MONTHLY_ORDER_VOLUME_SQL = f"""
SELECT CAST(date_trunc('month', l.order_date) AS DATE) AS month, i.item_type,
       CAST(sum(l.quantity_ordered) AS DECIMAL(38,4)) AS total_qty, count(*) AS lines,
       count(DISTINCT l.order_id) AS orders
FROM ({_LINES_WITH_ORDERS}) l LEFT JOIN stock_items i ON i.item_id = l.item_id
WHERE l.order_date IS NOT NULL GROUP BY 1, 2"""

SUPPLIER_SPEND_SQL = f"""
SELECT order_supplier_id AS supplier_id, CAST(year(order_date) AS INT) AS year,
       CAST(sum(quantity_ordered * price_per_unit) AS DECIMAL(38,6)) AS spend, count(*) AS lines
FROM ({_LINES_WITH_ORDERS}) WHERE order_date IS NOT NULL GROUP BY 1, 2"""

SUPPLIER_RATING_TREND_SQL = """
WITH q AS (SELECT supplier_id, CAST(date_trunc('quarter', review_date) AS DATE) AS quarter, count(*) AS reviews,
                  avg(CAST(rating AS DOUBLE)) AS avg_rating
           FROM supplier_reviews
           WHERE supplier_id IS NOT NULL AND review_date IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2)
SELECT *, avg_rating - lag(avg_rating) OVER (PARTITION BY supplier_id ORDER BY quarter) AS change FROM q"""

CONTRACT_STATUS_SQL = """
SELECT supplier_id, status,
       CASE WHEN status = 'active' THEN CAST(datediff('day', DATE '2025-06-30', CAST(contract_end_date AS DATE)) AS INT)
       END AS days_left
FROM (SELECT *, CASE WHEN contract_start_date IS NULL THEN 'unknown'
                     WHEN contract_end_date < contract_start_date THEN 'invalid'
                     WHEN contract_start_date > TIMESTAMP '2025-06-30 00:00:00' THEN 'not_started'
                     WHEN contract_end_date IS NULL THEN 'open_ended'
                     WHEN contract_end_date < TIMESTAMP '2025-06-30 00:00:00' THEN 'expired'
                     ELSE 'active' END AS status FROM suppliers)"""


def _text_problem_sql(col: str) -> str:
    t = trim_ws(col)
    return (f"CASE WHEN {col} IS NULL THEN 'null' WHEN {t} = '' THEN 'blank' "
            f"WHEN lower({t}) = 'n/a' THEN 'placeholder' "
            f"WHEN NOT regexp_matches({col}, '[A-Za-z0-9]') THEN 'no_token' "
            f"WHEN len(regexp_extract_all({col}, '\\S+')) > 1000 THEN 'too_long' END")


TEXT_QUALITY_AUDIT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS row_key, {_text_problem_sql(c)} AS problem, "
    f"CAST(length({c}) AS INT) AS n_chars FROM {t}" for t, k, c in TEXT_COLUMNS) + ") WHERE problem IS NOT NULL"

TOP_ITEMS_PER_MONTH_SQL = f"""
WITH q AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, item_id,
                  CAST(coalesce(sum(quantity_ordered), 0) AS DECIMAL(38,4)) AS qty
           FROM ({_LINES_WITH_ORDERS}) WHERE item_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY qty DESC, item_id) AS rank FROM q)
SELECT month, CAST(rank AS INT) AS rank, item_id, qty FROM r WHERE rank <= 5"""

WAREHOUSE_STOCK_BY_WEIGHT_SQL = f"""
SELECT s.warehouse_id, {norm_label('i.weight_category')} AS weight,
       CAST(sum(s.quantity_in_stock) AS DECIMAL(38,4)) AS held, count(DISTINCT s.item_id) AS items
FROM stock_levels s JOIN stock_items i ON i.item_id = s.item_id
WHERE s.warehouse_id IS NOT NULL GROUP BY 1, 2"""

LATE_ORDERS_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', expected_delivery) AS DATE) AS month, count(*) AS delivered,
       count(*) FILTER (WHERE days_late > 0) AS late, count(*) FILTER (WHERE days_late <= 0) AS on_time,
       avg(CAST(days_late AS DOUBLE)) AS mean_days_late, CAST(max(days_late) AS INT) AS max_days_late
FROM ({_DELIVERED}) GROUP BY 1"""

SUPPLIER_LEAD_TIME_TREND_SQL = """
WITH q AS (SELECT supplier_id, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter, count(*) AS orders,
                  avg(CAST(datediff('day', order_date, expected_delivery) AS DOUBLE)) AS mean_lead_days
           FROM purchase_orders
           WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL AND expected_delivery IS NOT NULL GROUP BY 1, 2)
SELECT *, mean_lead_days - lag(mean_lead_days) OVER (PARTITION BY supplier_id ORDER BY quarter) AS change FROM q"""

WAREHOUSE_SHIPMENT_PROBLEM_RATE_SQL = f"""
SELECT warehouse_id, CAST(date_trunc('month', shipment_date) AS DATE) AS month, count(*) AS shipments,
       count(*) FILTER (WHERE {norm_label('shipment_status')} IN ('delayed', 'returned', 'lost')) AS problems,
       CAST(count(*) FILTER (WHERE {norm_label('shipment_status')} IN ('delayed', 'returned', 'lost')) AS DOUBLE)
         / count(*) AS problem_rate
FROM shipments WHERE warehouse_id IS NOT NULL AND shipment_date IS NOT NULL GROUP BY 1, 2"""
