"""Clean fact tables built from the raw business tables, and reports over their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.dates import parse_date_text, parsed_day
from chainlens.functions.text import normalize_label
from chainlens.operators import maintenance
from chainlens.plans import sqltext
from chainlens.session import work_dir
from chainlens.sources import read_table


def order_line_facts_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write accepted lines and rejected ones with their reason, and return the accepted.

    Every distinct line lands in ``out_dir/accepted=true`` or ``out_dir/accepted=false``. A line is
    rejected if others with its id differ from it, if its order or item is unknown, or if its
    quantity or price is missing; the first of these is its reason.
    """
    lines = maintenance.split_conflicts(read_table(spark, root, "order_lines"), "order_item_id")
    orders = read_table(spark, root, "purchase_orders").select(
        "order_id", "supplier_id", "order_date", normalize_label("status").alias("status"),
        F.datediff(parsed_day("actual_delivery"), "expected_delivery").alias("days_late"), F.lit(True).alias("in_orders"))
    items = read_table(spark, root, "stock_items").select(
        "item_id", normalize_label("weight_category").alias("weight_category"), F.lit(True).alias("in_items"))
    reason = (F.when(F.col("conflict"), "conflict").when(F.col("in_orders").isNull(), "order")
              .when(F.col("in_items").isNull(), "item")
              .when(F.col("quantity_ordered").isNull() | F.col("price_per_unit").isNull(), "value"))
    facts = lines.join(orders, "order_id", "left").join(items, "item_id", "left").select(
        "order_item_id", "order_id", "item_id", "supplier_id", "order_date", "status", "weight_category",
        "quantity_ordered", "price_per_unit",
        (F.col("quantity_ordered") * F.col("price_per_unit")).cast("decimal(38,6)").alias("amount"), "days_late",
        reason.alias("reason"))
    facts.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(out_dir)
    schema = facts.withColumn("accepted", F.lit(True)).schema
    return spark.read.schema(schema).parquet(out_dir).where("accepted").drop("reason", "accepted")


def order_line_facts(spark: SparkSession, root: str) -> DataFrame:
    """The clean order lines that reports read, with facts of their order and item."""
    return order_line_facts_to(spark, root, work_dir(spark, "order_line_facts"))


def load_portal_reviews_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Type the portal's text export and write it to ``out_dir``; returns the verdict on every row.

    ``supplier_reviews`` there is the next version of that table: the stored reviews with the accepted
    rows appended; ``rejected`` holds the others unchanged with their problem.
    """
    portal = read_table(spark, root, "portal_reviews")
    stored = read_table(spark, root, "supplier_reviews")
    known = stored.select("review_id", F.lit(True).alias("_stored")).where("review_id is not null").distinct()
    suppliers = read_table(spark, root, "suppliers").select("supplier_id", F.lit(True).alias("_supplier")).distinct()
    # Two decimals decide how a number rounds to one, halves away from zero.
    number = r"^\s*([+-]?\d+)(?:\.(\d{1,2})\d*)?\s*$"
    exact = F.expr("try_cast(concat(_whole, '.', _part, '0') as decimal(38,3))")
    when = parse_date_text("review_date")
    typed = (portal.join(known, "review_id", "left").join(suppliers, "supplier_id", "left")
             .withColumn("_whole", F.regexp_extract("rating", number, 1)).withColumn("_part", F.regexp_extract("rating", number, 2))
             .withColumn("_rating", F.when(F.col("rating").rlike(number), F.round(exact, 1))).withColumn("_when", when))
    problem = (F.when(F.col("_stored"), "review_id")
               .when(F.col("supplier_id").isNotNull() & F.col("_supplier").isNull(), "supplier_id")
               .when(F.col("rating").isNotNull() & ~F.coalesce(F.abs("_rating") < 10, F.lit(False)), "rating")
               .when(F.col("_when.status") == "invalid", "review_date")
               .when(F.char_length("submitted_by") > 100, "submitted_by"))
    folder = f"{out_dir}/checked"
    checked = typed.select(*portal.columns, problem.alias("problem"), F.expr("try_cast(_rating as decimal(2,1))").alias("_rating"),
                           F.col("_when.ts").alias("_ts"))
    checked.write.parquet(folder)
    checked = spark.read.schema(checked.schema).parquet(folder)
    good = checked.where("problem is null")
    typed = good.select(*[c for c in portal.columns if c not in ("rating", "review_date")], F.col("_rating").alias("rating"), F.col("_ts").alias("review_date"))
    stored.unionByName(typed, allowMissingColumns=True).write.parquet(f"{out_dir}/supplier_reviews")
    checked.where("problem is not null").select(*portal.columns, "problem").write.parquet(f"{out_dir}/rejected")
    accepted = F.col("problem").isNull()
    return checked.select("review_id", "supplier_id", F.when(accepted, F.col("_rating")).alias("rating"),
                          F.when(accepted, F.col("_ts")).alias("review_date"), "problem")


def load_portal_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every review of the portal's export with its typed values, or the first column that does not fit."""
    return load_portal_reviews_to(spark, root, work_dir(spark, "load_portal_reviews"))


def supplier_outage_impact(spark: SparkSession, root: str) -> DataFrame:
    """What is at stake if a supplier stops: its items, open orders that need them, and stock still held."""
    items = read_table(spark, root, "stock_items").where("supplier_id is not null").select("item_id", "supplier_id")
    lines = read_table(spark, root, "order_lines").distinct()
    still_open = read_table(spark, root, "purchase_orders").where(normalize_label("status").isin("pending", "shipped", "in transit"))
    demand = lines.join(still_open.select("order_id"), "order_id").join(items, "item_id")
    demand = demand.groupBy("supplier_id", "order_id").agg(F.sum("quantity_ordered").alias("q")).groupBy("supplier_id").agg(
        F.count("order_id").alias("open_orders"), F.sum("q").alias("open_qty"))
    stock = read_table(spark, root, "stock_levels").join(items, "item_id").groupBy("supplier_id", "warehouse_id").agg(
        F.sum("quantity_in_stock").alias("q")).groupBy("supplier_id").agg(
        F.count("warehouse_id").alias("warehouses"), F.sum("q").alias("held"))
    out = read_table(spark, root, "suppliers").select("supplier_id")
    for side in (items.groupBy("supplier_id").agg(F.count("item_id").alias("items")), demand, stock):
        out = out.join(side, "supplier_id", "left")
    def filled(name: str, kind: str):
        return F.coalesce(F.col(name).cast(kind), F.lit(0).cast(kind)).alias(name)

    return out.select("supplier_id", filled("items", "bigint"), filled("open_orders", "bigint"), filled("open_qty", "decimal(38,4)"),
                      filled("warehouses", "bigint"), filled("held", "decimal(38,4)"))


def inventory_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Items, units and value of stock per item type at the end of every month of the change feed.

    Each item contributes what changed in a month, and running sums per type give the state at its
    end, so the work grows with the changes and not with items times months.
    """
    items = read_table(spark, root, "stock_items")
    changes = read_table(spark, root, "stock_item_changes").withColumn("month", F.trunc(F.to_date("changed_at"), "month"))
    first, last = changes.agg(F.min("month"), F.max("month")).first()
    first, last = F.lit(first).cast("date"), F.lit(last).cast("date")
    values = ["quantity_in_stock", "unit_price"]
    # the stored catalog precedes every change, as NULL sorts first
    states = changes.select("item_id", "month", "changed_at", "change_id", *values).unionByName(
        items.select("item_id", first.alias("month"), *values), allowMissingColumns=True)
    states = states.where("month is not null").groupBy("item_id", "month").agg(F.max(F.struct("changed_at", "change_id", *values)).alias("s"))
    held = states.select("item_id", "month", F.lit(1).alias("items"), F.coalesce("s.quantity_in_stock", F.lit(0)).cast("decimal(38,0)").alias("units"),
                         F.coalesce(F.col("s.quantity_in_stock").cast("decimal(20,0)") * F.col("s.unit_price"), F.lit(0)).cast("decimal(38,2)").alias("stock_value"))
    by_item = Window.partitionBy("item_id").orderBy("month")
    sums = ("items", "units", "stock_value")
    moves = held.select("item_id", "month", *((F.col(c) - F.coalesce(F.lag(c).over(by_item), F.lit(0))).alias(c) for c in sums))
    monthly = moves.join(items.select("item_id", "item_type"), "item_id", "left").groupBy("item_type", "month").agg(*(F.sum(c).alias(c) for c in sums))
    by_type = Window.partitionBy("item_type").orderBy("month")
    running = monthly.select("item_type", "month", F.lead("month").over(by_type).alias("next"), *(F.sum(c).over(by_type).alias(c) for c in sums))
    until = F.coalesce(F.add_months("next", -1), last)
    return running.select(F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("month"), "item_type",
                          F.col("items").cast("bigint"), F.col("units").cast("bigint"), F.col("stock_value").cast("decimal(38,2)"))


ORDER_LINE_FACTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT order_item_id, d.order_id, d.item_id, o.supplier_id, o.order_date, {sqltext.norm_label('o.status')} AS status,
       {sqltext.norm_label('i.weight_category')} AS weight_category, quantity_ordered, price_per_unit,
       quantity_ordered * price_per_unit AS amount,
       date_diff('day', o.expected_delivery, {sqltext.parsed_day('o.actual_delivery')}) AS days_late
FROM d JOIN purchase_orders o ON o.order_id = d.order_id JOIN stock_items i ON i.item_id = d.item_id
WHERE quantity_ordered IS NOT NULL AND price_per_unit IS NOT NULL
  AND order_item_id IN (SELECT order_item_id FROM d GROUP BY order_item_id HAVING count(*) = 1)"""

SUPPLIER_OUTAGE_IMPACT_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT i.supplier_id, count(DISTINCT l.order_id) AS open_orders, sum(l.quantity_ordered) AS open_qty
      FROM l JOIN stock_items i ON i.item_id = l.item_id JOIN purchase_orders o ON o.order_id = l.order_id
      WHERE {sqltext.norm_label('o.status')} IN ('pending', 'shipped', 'in transit') GROUP BY i.supplier_id),
h AS (SELECT i.supplier_id, count(DISTINCT s.warehouse_id) AS warehouses, sum(s.quantity_in_stock) AS held
      FROM stock_levels s JOIN stock_items i ON i.item_id = s.item_id GROUP BY i.supplier_id)
SELECT s.supplier_id, (SELECT count(*) FROM stock_items i WHERE i.supplier_id = s.supplier_id) AS items,
       coalesce(open_orders, 0) AS open_orders, coalesce(open_qty, 0) AS open_qty,
       coalesce(warehouses, 0) AS warehouses, coalesce(held, 0) AS held
FROM suppliers s LEFT JOIN d ON d.supplier_id = s.supplier_id LEFT JOIN h ON h.supplier_id = s.supplier_id"""

INVENTORY_VALUE_HISTORY_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM stock_item_changes),
c AS (SELECT * FROM (SELECT m.month, s.*, row_number() OVER (PARTITION BY m.month, item_id ORDER BY changed_at DESC, change_id DESC) AS rn
                     FROM m JOIN stock_item_changes s ON s.changed_at < m.month + INTERVAL 1 MONTH) WHERE rn = 1),
b AS (SELECT m.month, i.* FROM m, stock_items i),
s AS (SELECT coalesce(b.month, c.month) AS month, b.item_type,
             CASE WHEN c.item_id IS NULL THEN b.quantity_in_stock ELSE c.quantity_in_stock END AS q,
             CASE WHEN c.item_id IS NULL THEN b.unit_price ELSE c.unit_price END AS p
      FROM b FULL JOIN c ON b.month = c.month AND b.item_id = c.item_id)
SELECT month, item_type, count(*) AS items, CAST(coalesce(sum(q), 0) AS BIGINT) AS units, coalesce(sum(q * p), 0) AS stock_value
FROM s GROUP BY month, item_type"""

LOAD_PORTAL_REVIEWS_SQL = f"""
WITH t AS (SELECT *, {sqltext.trim_ws('rating')} AS r, {sqltext.parsed_day('review_date')} AS day FROM portal_reviews),
p AS (SELECT *, CASE WHEN regexp_full_match(r, '[+-]?\\d+(\\.\\d+)?') THEN round(try_cast(r AS DECIMAL(38,12)), 1) END AS n FROM t),
q AS (SELECT *, CASE WHEN review_id IN (SELECT review_id FROM supplier_reviews WHERE review_id IS NOT NULL) THEN 'review_id'
                     WHEN supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'supplier_id'
                     WHEN rating IS NOT NULL AND (n IS NULL OR abs(n) >= 10) THEN 'rating'
                     WHEN review_date IS NOT NULL AND day IS NULL THEN 'review_date'
                     WHEN length(submitted_by) > 100 THEN 'submitted_by' END AS problem FROM p)
SELECT review_id, supplier_id, CASE WHEN problem IS NULL THEN n END AS rating,
       CASE WHEN problem IS NULL THEN try_cast({sqltext.trim_ws('review_date')} AS TIMESTAMP) END AS review_date, problem FROM q"""
