"""What orders tell over time: prices paid, stock at cost, items that travelled together, and where orders wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.dates import parsed_day
from chainlens.functions.text import collapse_ws, normalize_label
from chainlens.operators import shared_groups
from chainlens.operators.asof import state_at_day_end
from chainlens.operators.intervals import overlapping_pairs
from chainlens.plans import sqltext
from chainlens.plans.facts import ORDER_LINE_FACTS_SQL, order_line_facts
from chainlens.sources import read_table

STATUS_CHANGES = "status_change_id bigint, order_id bigint, changed_at timestamp_ntz, status string"


def list_price_at_order(spark: SparkSession, root: str) -> DataFrame:
    """Each clean order line with the list price valid on the day of its order, and what was paid above it."""
    lines = order_line_facts(spark, root)
    priced = state_at_day_end(lines, "item_id", "order_date", read_table(spark, root, "stock_item_changes"), "changed_at", "change_id", ["unit_price"])
    catalog = read_table(spark, root, "stock_items").select("item_id", F.col("unit_price").alias("first_price"))
    known = F.when(F.col("state").isNotNull(), F.col("state.unit_price")).otherwise(F.col("first_price"))
    priced = priced.join(catalog, "item_id", "left").withColumn("list_price", F.when(F.col("order_date").isNotNull(), known))
    return priced.select("order_item_id", "item_id", "order_date", "price_per_unit", "list_price", F.col("state.changed_at").alias("price_since"),
                         (F.col("quantity_ordered") * (F.col("price_per_unit") - F.col("list_price"))).cast("decimal(38,6)").alias("overpaid"))


def recall_trace(spark: SparkSession, root: str, item: int = 1001, faulty_from: str = "2025-01-01") -> DataFrame:
    """Items that a faulty one can have affected since it was faulty: those in orders with it, and so on from order to order."""
    orders = read_table(spark, root, "purchase_orders").select("order_id", "order_date")
    held = read_table(spark, root, "order_lines").select("order_id", "item_id").join(orders, "order_id")
    found = shared_groups.spread_in_time(held, "order_id", "item_id", "order_date", item, faulty_from)
    return found.select("item_id", F.col("since").alias("affected_since"), F.col("steps").alias("orders_away"))


def item_importance(spark: SparkSession, root: str) -> DataFrame:
    """How central each item is among the items bought together."""
    return shared_groups.importance(read_table(spark, root, "order_lines"), "order_id", "item_id")


def spend_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Spend by supplier, item type and month, with every subtotal and the grand total.

    The finest level is summed first, so that only its groups are repeated for the subtotals.
    """
    types = read_table(spark, root, "stock_items").select("item_id", "item_type")
    lines = order_line_facts(spark, root).join(types, "item_id", "left").withColumn("month", F.trunc("order_date", "month"))
    by = ["supplier_id", "item_type", "month"]
    finest = lines.groupBy(*by).agg(F.sum("amount").alias("spend"), F.count("*").alias("lines"))
    flags = [(F.grouping(c) == 0).alias(flag) for c, flag in zip(by, ("by_supplier", "by_type", "by_month"))]
    sums = finest.cube(*by).agg(*flags, F.sum("spend").cast("decimal(38,6)").alias("spend"), F.sum("lines").alias("lines"))
    total = F.col("by_supplier") | F.col("by_type") | F.col("by_month") | F.col("lines").isNotNull()  # no lines, no grand total
    return sums.where(total).select("by_supplier", "by_type", "by_month", *by, "spend", "lines")


def interchangeable_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of suppliers that offer an item of the same name under contracts running at the same time."""
    offers = read_table(spark, root, "stock_items").select("supplier_id", collapse_ws(F.col("item_name")).alias("item_name")).where("item_name != ''").distinct()
    contracts = read_table(spark, root, "suppliers").select("supplier_id", "contract_start_date", "contract_end_date")
    pairs = overlapping_pairs(offers.join(contracts, "supplier_id"), "item_name", "supplier_id", "contract_start_date", "contract_end_date")
    return pairs.select("item_name", F.col("a").alias("supplier_a"), F.col("b").alias("supplier_b"), "overlap_from", "overlap_to")


def order_stage_times(spark: SparkSession, root: str) -> DataFrame:
    """How often orders move from one status to another, and how long they stayed in the first."""
    changes = spark.read.schema(STATUS_CHANGES).parquet(f"{root.rstrip('/')}/order_status_changes.parquet").distinct()
    changes = changes.withColumn("status", normalize_label("status"))
    order = Window.partitionBy("order_id").orderBy("changed_at", "status_change_id")
    first = F.row_number().over(order) == 1
    stays = changes.withColumn("starts", first | ~F.lag("status").over(order).eqNullSafe(F.col("status"))).where("starts")
    moves = stays.select("status", F.lead("status").over(order).alias("next_status"), "changed_at", F.lead("changed_at").over(order).alias("until"))
    hours = F.expr("timestampdiff(MICROSECOND, changed_at, until)") / 3.6e9
    return moves.where("until is not null").groupBy("status", "next_status").agg(
        F.count("*").alias("moves"), F.avg(hours).alias("mean_hours"), F.max(hours).alias("longest_hours"))


def stock_value_at_cost(spark: SparkSession, root: str) -> DataFrame:
    """Each item's stock at the prices paid for it, if what came last is what is left, and how old it is.

    Deliveries are first added up by item and day. Only on the day on which the stock is used up do single lines
    matter, so that an item with a large share of all lines is not sorted in one task.
    """
    orders = read_table(spark, root, "purchase_orders").select("order_id", parsed_day("actual_delivery").alias("day"))
    stock = read_table(spark, root, "stock_items").select("item_id", F.col("quantity_in_stock").alias("units"))
    lines = order_line_facts(spark, root).where("status = 'delivered' and quantity_ordered > 0").join(orders.where("day is not null"), "order_id")
    lines = lines.select("item_id", "day", "order_item_id", F.col("quantity_ordered").cast("decimal(38,4)").alias("q"), F.col("price_per_unit").alias("price"))
    days = lines.groupBy("item_id", "day").agg(F.sum("q").alias("q"), F.sum((F.col("q") * F.col("price")).cast("decimal(38,6)")).alias("cost"))
    later = Window.partitionBy("item_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum("q").over(later), F.lit(0))).join(stock.where("units > 0"), "item_id").where("before < units")
    whole = days.where("before + q <= units").select("item_id", "day", "q", "cost")
    last = days.where("before + q > units").select("item_id", "day", (F.col("units") - F.col("before")).cast("decimal(38,4)").alias("room"))
    of_day = Window.partitionBy("item_id").orderBy(F.desc("order_item_id")).rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.join(last, ["item_id", "day"]).withColumn("drawn", F.coalesce(F.sum("q").over(of_day), F.lit(0))).where("drawn < room")
    used = F.least(F.col("q"), F.col("room") - F.col("drawn")).cast("decimal(38,4)")
    parts = parts.select("item_id", "day", used.alias("q"), (used * F.col("price")).cast("decimal(38,6)").alias("cost"))
    drawn = whole.unionByName(parts).groupBy("item_id").agg(F.sum("q").alias("q"), F.sum("cost").alias("cost"), F.min("day").alias("oldest_delivery"))
    return stock.join(drawn, "item_id", "left").select(
        "item_id", "units", F.coalesce("q", F.lit(0)).cast("decimal(38,4)").alias("priced_units"),
        F.coalesce("cost", F.lit(0)).cast("decimal(38,6)").alias("cost_value"), "oldest_delivery")


LIST_PRICE_AT_ORDER_SQL = f"""
WITH f AS ({ORDER_LINE_FACTS_SQL}),
c AS (SELECT order_item_id, unit_price, changed_at FROM f JOIN stock_item_changes s ON s.item_id = f.item_id AND changed_at < order_date + INTERVAL 1 DAY
      QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC, change_id DESC) = 1),
p AS (SELECT f.*, changed_at AS price_since, CASE WHEN order_date IS NULL THEN NULL WHEN c.order_item_id IS NOT NULL THEN c.unit_price ELSE i.unit_price END AS list_price
      FROM f LEFT JOIN c ON c.order_item_id = f.order_item_id JOIN stock_items i ON i.item_id = f.item_id)
SELECT order_item_id, item_id, order_date, price_per_unit, list_price, price_since, quantity_ordered * (price_per_unit - list_price) AS overpaid FROM p"""

SPEND_SUBTOTALS_SQL = f"""
WITH f AS ({ORDER_LINE_FACTS_SQL}),
l AS (SELECT f.supplier_id, item_type, CAST(date_trunc('month', order_date) AS DATE) AS month, amount FROM f JOIN stock_items i ON i.item_id = f.item_id)
SELECT grouping(supplier_id) = 0 AS by_supplier, grouping(item_type) = 0 AS by_type, grouping(month) = 0 AS by_month,
       supplier_id, item_type, month, sum(amount) AS spend, count(*) AS lines
FROM l GROUP BY CUBE (supplier_id, item_type, month) HAVING count(*) > 0"""

_NAME = f"lower(regexp_replace({sqltext.trim_ws('item_name')}, '\\s+', ' ', 'g'))"
INTERCHANGEABLE_SUPPLIERS_SQL = f"""
WITH o AS (SELECT DISTINCT {_NAME} AS item_name, s.supplier_id, contract_start_date AS a, contract_end_date AS z
           FROM stock_items i JOIN suppliers s ON s.supplier_id = i.supplier_id
           WHERE {_NAME} <> '' AND contract_start_date IS NOT NULL AND (contract_end_date IS NULL OR contract_end_date >= contract_start_date))
SELECT x.item_name, x.supplier_id AS supplier_a, y.supplier_id AS supplier_b, greatest(x.a, y.a) AS overlap_from, least(x.z, y.z) AS overlap_to
FROM o x JOIN o y ON x.item_name = y.item_name AND x.supplier_id < y.supplier_id
WHERE (x.z IS NULL OR x.z >= y.a) AND (y.z IS NULL OR y.z >= x.a)"""

ORDER_STAGE_TIMES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM order_status_changes),
c AS (SELECT order_id, changed_at, status_change_id, {sqltext.norm_label('status')} AS status FROM d),
s AS (SELECT *, lag(status) OVER w IS DISTINCT FROM status OR row_number() OVER w = 1 AS starts FROM c
      WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, status_change_id)),
m AS (SELECT status, lead(status) OVER w AS next_status, changed_at, lead(changed_at) OVER w AS until FROM s WHERE starts
      WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, status_change_id))
SELECT status, next_status, count(*) AS moves, avg(epoch_us(until) - epoch_us(changed_at)) / 3.6e9 AS mean_hours,
       max(epoch_us(until) - epoch_us(changed_at)) / 3.6e9 AS longest_hours
FROM m WHERE until IS NOT NULL GROUP BY status, next_status"""

STOCK_VALUE_AT_COST_SQL = f"""
WITH f AS ({ORDER_LINE_FACTS_SQL}),
l AS (SELECT f.item_id, order_item_id, quantity_ordered AS q, price_per_unit AS price, {sqltext.parsed_day('o.actual_delivery')} AS day
      FROM f JOIN purchase_orders o ON o.order_id = f.order_id WHERE f.status = 'delivered' AND quantity_ordered > 0),
r AS (SELECT *, coalesce(sum(q) OVER (PARTITION BY item_id ORDER BY day DESC, order_item_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM l WHERE day IS NOT NULL),
u AS (SELECT r.*, least(q, quantity_in_stock - before) AS used FROM r JOIN stock_items i ON i.item_id = r.item_id WHERE before < quantity_in_stock)
SELECT i.item_id, quantity_in_stock AS units, coalesce(sum(used), 0) AS priced_units, coalesce(sum(used * price), 0) AS cost_value, min(day) AS oldest_delivery
FROM stock_items i LEFT JOIN u ON u.item_id = i.item_id GROUP BY i.item_id, quantity_in_stock"""
