"""Supplier, item and warehouse rankings driven by concept scores.

W(p) is the distance from an item's weight-category vector to phrase p, D(p)
the same for a review's transit-delay category. Many rankings are defined over
items joined to reviews (and warehouses) by supplier, a join that yields
I x R (x H) rows per supplier. Every statistic used reads one side only, and
each row of a side is repeated equally often, so means and population
deviations are computed per supplier on each side first and the small
per-supplier results are joined. The product is never built; a supplier that
holds a large share of the rows costs no more than the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions import vectors as V
from chainlens.operators import concepts as C
from chainlens.plans.sqltext import label_score_ctes, norm_label, parsed_day
from chainlens.functions.dates import parse_date_text
from chainlens.functions.text import normalize_label
from chainlens.sources import read_table


def _asc(c: Column) -> Column:
    return V.rounded(c).asc_nulls_last()


def scored_items(spark: SparkSession, root: str, phrases: dict[str, str]) -> DataFrame:
    items = read_table(spark, root, "stock_items")
    return C.with_concept_scores(items, "weight_category", phrases)


def scored_reviews(spark: SparkSession, root: str, phrases: dict[str, str]) -> DataFrame:
    reviews = read_table(spark, root, "supplier_reviews").drop("supply_review_vector", "review_text")
    return C.with_concept_scores(reviews, "transit_delay_category", phrases)


def with_item_names(items: DataFrame, top: DataFrame) -> DataFrame:
    """``top`` with all non-NULL item names of each supplier, sorted in binary order and joined by ', '.

    ``top`` is a ranking already cut to a few suppliers that have items, one row each. It is
    broadcast to the items and its columns travel along, so that it is computed once.
    """
    picked = items.select("supplier_id", "item_name").join(F.broadcast(top), "supplier_id")
    return picked.groupBy(*top.columns).agg(
        F.expr("listagg(item_name, ', ') WITHIN GROUP (ORDER BY item_name)").alias("item_names"))


def _top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    return df.orderBy(*order).limit(k)


# ---------------------------------------------------------------------------
# Reliable suppliers
# ---------------------------------------------------------------------------

def _reliable_candidates(spark: SparkSession, root: str) -> DataFrame:
    items = read_table(spark, root, "stock_items").where(F.col("supplier_id").isNotNull())
    item_side = items.groupBy("supplier_id").agg(
        F.sum("quantity_in_stock").alias("stock_sum"), F.count("quantity_in_stock").alias("stock_n"))
    reviews = scored_reviews(spark, root, {"d_low": C.LOW_DELAY}).where(F.col("supplier_id").isNotNull())
    review_side = reviews.groupBy("supplier_id").agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_n"),
        F.avg("d_low").alias("avg_delay_dist"))
    joined = item_side.join(review_side, "supplier_id")
    # Thresholds compared exactly: mean > 100 as sum > 100 * n, mean >= 4.0 in decimal.
    kept = joined.where(
        (F.col("stock_n") > 0) & (F.col("stock_sum") > F.col("stock_n") * 100)
        & (F.col("rating_n") > 0) & (F.col("rating_sum") >= F.col("rating_n") * F.lit(4.0)))
    return kept.select(
        "supplier_id",
        (F.col("stock_sum").cast("double") / F.col("stock_n")).alias("avg_stock"),
        (F.col("rating_sum").cast("double") / F.col("rating_n")).alias("avg_rating"),
        "avg_delay_dist")


def reliable_suppliers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Suppliers with mean item stock > 100 and mean rating >= 4.0, closest to 'low delay' first."""
    return _top(_reliable_candidates(spark, root), k, _asc(F.col("avg_delay_dist")), F.col("supplier_id"))


def reliable_suppliers_with_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The reliable-supplier ranking with name, contact and all item names of each supplier."""
    suppliers = read_table(spark, root, "suppliers").select("supplier_id", "supplier_name", "contact_name")
    cand = _reliable_candidates(spark, root).join(suppliers, "supplier_id")
    top = _top(cand, k, _asc(F.col("avg_delay_dist")), F.col("supplier_id"))
    out = with_item_names(read_table(spark, root, "stock_items"), top)
    return out.select("supplier_id", "supplier_name", "contact_name", "avg_stock", "avg_rating",
                      "avg_delay_dist", "item_names")


# ---------------------------------------------------------------------------
# Weight-category rankings
# ---------------------------------------------------------------------------

def _item_concept_suppliers(spark: SparkSession, root: str, phrase: str, out: str, k: int) -> DataFrame:
    items = scored_items(spark, root, {"w": phrase})
    per = items.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("item_count"), F.avg("w").alias(out))
    return _top(per, k, _asc(F.col(out)), F.col("supplier_id").asc_nulls_last())


def heavy_item_suppliers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The suppliers whose items are on average closest to 'heavy items' (NULL supplier is a group)."""
    return _item_concept_suppliers(spark, root, C.HEAVY_ITEMS, "avg_heavy_dist", k)


def light_item_suppliers(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The suppliers whose items are on average closest to 'light items'."""
    return _item_concept_suppliers(spark, root, C.LIGHT_ITEMS, "avg_light_dist", k)


def _item_side(spark: SparkSession, root: str, phrases: dict[str, str], aggs: list[Column]) -> DataFrame:
    items = scored_items(spark, root, phrases).where(F.col("supplier_id").isNotNull())
    return items.groupBy("supplier_id").agg(*aggs)


def _review_side(spark: SparkSession, root: str, phrases: dict[str, str], aggs: list[Column]) -> DataFrame:
    reviews = scored_reviews(spark, root, phrases).where(F.col("supplier_id").isNotNull())
    return reviews.groupBy("supplier_id").agg(*aggs)


def heavy_fast_suppliers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Suppliers ranked by mean W('heavy items'), then mean D('low delay'), with their item names."""
    item_side = _item_side(spark, root, {"w": C.HEAVY_ITEMS}, [F.avg("w").alias("avg_heavy_dist")])
    review_side = _review_side(spark, root, {"d": C.LOW_DELAY}, [F.avg("d").alias("avg_delay_dist")])
    suppliers = read_table(spark, root, "suppliers").select("supplier_id", "supplier_name", "contact_name")
    cand = item_side.join(review_side, "supplier_id").join(suppliers, "supplier_id")
    top = _top(cand, k, _asc(F.col("avg_heavy_dist")), _asc(F.col("avg_delay_dist")), F.col("supplier_id"))
    out = with_item_names(read_table(spark, root, "stock_items"), top)
    return out.select("supplier_id", "supplier_name", "contact_name", "avg_heavy_dist", "avg_delay_dist",
                      "item_names")


def supplier_delay_consistency(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Spread of the mean D('low delay') across each supplier's item weight categories.

    Reviews carry no item, so within a supplier every category sees the same
    reviews; the per-category mean is the supplier's review mean, and the
    category set comes from the distinct (supplier, category) pairs of items.
    """
    items = read_table(spark, root, "stock_items").where(F.col("supplier_id").isNotNull())
    categories = items.select("supplier_id", "weight_category").distinct()
    review_side = _review_side(spark, root, {"d": C.LOW_DELAY}, [F.avg("d").alias("m")])
    per_sup = categories.join(review_side, "supplier_id").groupBy("supplier_id").agg(
        (F.max("m") - F.min("m")).alias("delay_range"), F.stddev_pop("m").alias("delay_stddev"),
        F.avg("m").alias("overall_avg_delay"))
    suppliers = read_table(spark, root, "suppliers").select("supplier_id", "supplier_name")
    cand = per_sup.join(suppliers, "supplier_id")
    top = _top(cand, k, _asc(F.col("delay_range")), _asc(F.col("overall_avg_delay")), F.col("supplier_id"))
    out = with_item_names(read_table(spark, root, "stock_items"), top)
    return out.select("supplier_id", "supplier_name", "item_names", "delay_range", "delay_stddev",
                      "overall_avg_delay")


# ---------------------------------------------------------------------------
# Stock rankings
# ---------------------------------------------------------------------------

def lowest_stock_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The items with the least stock on hand (negative counts are smallest)."""
    items = read_table(spark, root, "stock_items").where(F.col("quantity_in_stock").isNotNull())
    return _top(items, k, F.col("quantity_in_stock").asc(), F.col("item_id").asc()).select(
        "item_id", "item_name", "quantity_in_stock")


def highest_stock_items(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The items with the most stock on hand."""
    items = read_table(spark, root, "stock_items").where(F.col("quantity_in_stock").isNotNull())
    return _top(items, k, F.col("quantity_in_stock").desc(), F.col("item_id").asc()).select(
        "item_id", "item_name", "quantity_in_stock")


def warehouse_on_hand(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Warehouses whose supplier's items have the smallest total catalog stock.

    Each warehouse has one supplier, so stock is summed per supplier first.
    """
    items = read_table(spark, root, "stock_items").where(F.col("supplier_id").isNotNull())
    per_sup = items.groupBy("supplier_id").agg(F.sum("quantity_in_stock").alias("total_on_hand"))
    wh = read_table(spark, root, "warehouses").select("warehouse_id", "supplier_id")
    cand = wh.join(per_sup, "supplier_id")
    return _top(cand, k, F.col("total_on_hand").asc_nulls_last(), F.col("warehouse_id")).select(
        "warehouse_id", F.col("total_on_hand").cast("bigint"))


# ---------------------------------------------------------------------------
# Warehouse and reliability rankings
# ---------------------------------------------------------------------------

def heavy_fast_warehouses(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Warehouses ranked by their supplier's mean W('heavy items'), then mean D('fast delivery')."""
    item_side = _item_side(spark, root, {"w": C.HEAVY_ITEMS}, [F.avg("w").alias("avg_heavy_score")])
    review_side = _review_side(spark, root, {"d": C.FAST_DELIVERY}, [F.avg("d").alias("avg_fast_score")])
    wh = read_table(spark, root, "warehouses").select("warehouse_id", "supplier_id")
    cand = wh.join(item_side, "supplier_id").join(review_side, "supplier_id")
    return _top(cand, k, _asc(F.col("avg_heavy_score")), _asc(F.col("avg_fast_score")),
                F.col("warehouse_id")).select("warehouse_id", "avg_heavy_score", "avg_fast_score")


def _reliability(spark: SparkSession, root: str, k: int, medium_threshold: float | None) -> DataFrame:
    review_side = _review_side(spark, root, {"d": C.LOW_DELAY},
                               [F.avg("d").alias("avg_delay"), F.stddev_pop("d").alias("delay_stddev")])
    items = read_table(spark, root, "stock_items").where(F.col("supplier_id").isNotNull())
    if medium_threshold is None:
        item_sups = items.select("supplier_id")
    else:
        scored = C.with_concept_scores(items, "weight_category", {"w_medium": C.MEDIUM_ITEMS})
        item_sups = scored.where(F.col("w_medium") <= F.lit(medium_threshold)).select("supplier_id")
    wh_sups = read_table(spark, root, "warehouses").select("supplier_id")
    suppliers = read_table(spark, root, "suppliers").select("supplier_id", "supplier_name")
    cand = (review_side.join(item_sups, "supplier_id", "left_semi").join(wh_sups, "supplier_id", "left_semi")
            .join(suppliers, "supplier_id"))
    return _top(cand, k, _asc(F.col("delay_stddev")), F.col("supplier_id")).select(
        "supplier_id", "supplier_name", "avg_delay", "delay_stddev")


def medium_goods_reliability(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Suppliers with items, reviews and warehouses, steadiest D('low delay') first."""
    return _reliability(spark, root, k, None)


def medium_goods_reliability_filtered(spark: SparkSession, root: str, k: int = 5,
                                      threshold: float = 1.0) -> DataFrame:
    """The steadiest-delay ranking restricted to suppliers with an item within ``threshold`` of 'medium items'."""
    return _reliability(spark, root, k, threshold)


# ---------------------------------------------------------------------------
# Expediting
# ---------------------------------------------------------------------------

def _per_supplier_top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Rows ranked within each supplier; the rank filter is applied partially before the shuffle."""
    w = Window.partitionBy("supplier_id").orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def expedite_heavy_skus(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The item x warehouse x review rows with the heaviest items and closest 'low delay' labels.

    The ranking is lexicographic: (W of item, D of review, item, warehouse,
    review). If ten items of a supplier precede item i on (W, item_id), each
    gives a row ahead of every row holding i, so only a supplier's first k
    items, first k reviews (on D, review_id) and first k warehouses can reach
    the overall top k. The product is built from those candidates only.
    """
    items = scored_items(spark, root, {"heavy_score": C.HEAVY_ITEMS}).where(F.col("supplier_id").isNotNull())
    items = _per_supplier_top(items.select("supplier_id", "item_id", "item_name", "heavy_score"), k,
                              _asc(F.col("heavy_score")), F.col("item_id"))
    reviews = scored_reviews(spark, root, {"delay_score": C.LOW_DELAY}).where(F.col("supplier_id").isNotNull())
    reviews = _per_supplier_top(reviews.select("supplier_id", "review_id", "delay_score"), k,
                                _asc(F.col("delay_score")), F.col("review_id"))
    wh = read_table(spark, root, "warehouses").where(F.col("supplier_id").isNotNull())
    wh = _per_supplier_top(wh.select("supplier_id", "warehouse_id"), k, F.col("warehouse_id"))
    cand = items.join(wh, "supplier_id").join(reviews, "supplier_id")
    return _top(cand, k, _asc(F.col("heavy_score")), _asc(F.col("delay_score")), F.col("item_id"),
                F.col("warehouse_id"), F.col("review_id")).select(
        "item_id", "item_name", "warehouse_id", "review_id", "heavy_score", "delay_score")


def expedite_skus_per_warehouse(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per warehouse, the ten distinct items to expedite: heaviest first, then mean D('low delay').

    A warehouse's candidates are its supplier's items and its delay score is
    the supplier's mean, so the per-warehouse order is the supplier's item
    order; the first k items are picked per supplier before meeting the
    warehouses.
    """
    items = scored_items(spark, root, {"heavy_score": C.HEAVY_ITEMS}).where(F.col("supplier_id").isNotNull())
    items = items.select("supplier_id", "item_id", "item_name", "heavy_score")
    top_items = _per_supplier_top(items, k, _asc(F.col("heavy_score")), F.col("item_id"))
    review_side = _review_side(spark, root, {"d": C.LOW_DELAY}, [F.avg("d").alias("delay_score")])
    wh = read_table(spark, root, "warehouses").where(F.col("supplier_id").isNotNull()).select(
        "warehouse_id", "supplier_id")
    cand = wh.join(top_items, "supplier_id").join(review_side, "supplier_id", "left")
    w = Window.partitionBy("warehouse_id").orderBy(_asc(F.col("heavy_score")), _asc(F.col("delay_score")),
                                                   F.col("item_id"))
    ranked = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("warehouse_id", "rank", "item_id", "item_name", "heavy_score", "delay_score")


def delay_consistency_observed(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Supplier delivery consistency from real lateness, per item weight category.

    Days late = parsed actual delivery day - promised day, per order line
    (exact repeated lines once). Per order supplier and normalised weight
    category: the mean; per supplier: range, population deviation and mean of
    those means. Lowest range first.
    """
    lines = read_table(spark, root, "order_lines").distinct().select("order_id", "item_id")
    orders = read_table(spark, root, "purchase_orders")
    day = parse_date_text(F.col("actual_delivery")).getField("day")
    orders = orders.select("order_id", "supplier_id", F.datediff(day, F.col("expected_delivery")).alias("late"))
    orders = orders.where(F.col("late").isNotNull())
    items = read_table(spark, root, "stock_items").select("item_id", normalize_label("weight_category").alias("cat"))
    j = lines.join(orders, "order_id").join(items, "item_id")
    m = j.groupBy("supplier_id", "cat").agg(F.avg(F.col("late").cast("double")).alias("m"))
    per = m.groupBy("supplier_id").agg((F.max("m") - F.min("m")).alias("delay_range"),
                                       F.stddev_pop("m").alias("delay_stddev"), F.avg("m").alias("overall_avg_delay"))
    sup = read_table(spark, root, "suppliers").select("supplier_id", "supplier_name")
    out = per.join(sup, "supplier_id")
    return _top(out, k, F.col("delay_range").asc_nulls_last(), F.col("overall_avg_delay").asc_nulls_last(),
                F.col("supplier_id")).select("supplier_id", "supplier_name", "delay_range", "delay_stddev",
                                             "overall_avg_delay")


# ---------------------------------------------------------------------------
# The same rankings in DuckDB SQL, written over the plain joins (test oracles)
# ---------------------------------------------------------------------------

_WI = label_score_ctes("wi", "stock_items", "weight_category",
                       {"w_heavy": C.HEAVY_ITEMS, "w_light": C.LIGHT_ITEMS, "w_medium": C.MEDIUM_ITEMS})
_RD = label_score_ctes("rd", "supplier_reviews", "transit_delay_category",
                       {"d_low": C.LOW_DELAY, "d_fast": C.FAST_DELIVERY})
_NAMES = ("(SELECT string_agg(x.item_name, ', ' ORDER BY x.item_name) FROM stock_items x "
          "WHERE x.supplier_id = a.supplier_id) AS item_names")
_IR = """SELECT i.supplier_id, i.item_id, i.item_name, i.quantity_in_stock, i.weight_category, r.review_id, r.rating,
          wi.w_heavy, wi.w_medium, rd.d_low, rd.d_fast
   FROM stock_items i JOIN supplier_reviews r ON r.supplier_id = i.supplier_id
   LEFT JOIN wi ON wi.label = i.weight_category LEFT JOIN rd ON rd.label = r.transit_delay_category"""

_RELIABLE = f"""WITH {_WI}, {_RD},
a AS (SELECT supplier_id, CAST(avg(quantity_in_stock) AS DOUBLE) AS avg_stock, avg(CAST(rating AS DOUBLE)) AS avg_rating,
             avg(d_low) AS avg_delay_dist, sum(quantity_in_stock) AS s, count(quantity_in_stock) AS n,
             sum(rating) AS rs, count(rating) AS rn
      FROM ({_IR}) GROUP BY supplier_id),
f AS (SELECT * FROM a WHERE n > 0 AND s > 100 * n AND rn > 0 AND rs >= 4.0 * rn)"""

RELIABLE_SUPPLIERS_SQL = f"""{_RELIABLE}
SELECT supplier_id, avg_stock, avg_rating, avg_delay_dist FROM f
ORDER BY round(avg_delay_dist, 6) NULLS LAST, supplier_id LIMIT 10"""

RELIABLE_SUPPLIERS_WITH_ITEMS_SQL = f"""{_RELIABLE}
SELECT a.supplier_id, s.supplier_name, s.contact_name, a.avg_stock, a.avg_rating, a.avg_delay_dist, {_NAMES}
FROM f a JOIN suppliers s ON s.supplier_id = a.supplier_id
ORDER BY round(a.avg_delay_dist, 6) NULLS LAST, a.supplier_id LIMIT 10"""


def _item_concept_sql(col: str, out: str) -> str:
    return f"""WITH {_WI}
SELECT i.supplier_id, count(*) AS item_count, avg(wi.{col}) AS {out}
FROM stock_items i LEFT JOIN wi ON wi.label = i.weight_category GROUP BY i.supplier_id
ORDER BY round({out}, 6) NULLS LAST, supplier_id NULLS LAST LIMIT 5"""


HEAVY_ITEM_SUPPLIERS_SQL = _item_concept_sql("w_heavy", "avg_heavy_dist")
LIGHT_ITEM_SUPPLIERS_SQL = _item_concept_sql("w_light", "avg_light_dist")

HEAVY_FAST_SUPPLIERS_SQL = f"""WITH {_WI}, {_RD},
a AS (SELECT supplier_id, avg(w_heavy) AS avg_heavy_dist, avg(d_low) AS avg_delay_dist FROM ({_IR}) GROUP BY 1)
SELECT a.supplier_id, s.supplier_name, s.contact_name, a.avg_heavy_dist, a.avg_delay_dist, {_NAMES}
FROM a JOIN suppliers s ON s.supplier_id = a.supplier_id
ORDER BY round(a.avg_heavy_dist, 6) NULLS LAST, round(a.avg_delay_dist, 6) NULLS LAST, a.supplier_id LIMIT 10"""

SUPPLIER_DELAY_CONSISTENCY_SQL = f"""WITH {_WI}, {_RD},
m AS (SELECT supplier_id, weight_category, avg(d_low) AS m FROM ({_IR}) GROUP BY 1, 2),
a AS (SELECT supplier_id, max(m) - min(m) AS delay_range, stddev_pop(m) AS delay_stddev, avg(m) AS overall_avg_delay
      FROM m GROUP BY 1)
SELECT a.supplier_id, s.supplier_name, {_NAMES}, a.delay_range, a.delay_stddev, a.overall_avg_delay
FROM a JOIN suppliers s ON s.supplier_id = a.supplier_id
ORDER BY round(a.delay_range, 6) NULLS LAST, round(a.overall_avg_delay, 6) NULLS LAST, a.supplier_id LIMIT 10"""

LOWEST_STOCK_ITEMS_SQL = """SELECT item_id, item_name, quantity_in_stock FROM stock_items
WHERE quantity_in_stock IS NOT NULL ORDER BY quantity_in_stock, item_id LIMIT 10"""

HIGHEST_STOCK_ITEMS_SQL = """SELECT item_id, item_name, quantity_in_stock FROM stock_items
WHERE quantity_in_stock IS NOT NULL ORDER BY quantity_in_stock DESC, item_id LIMIT 10"""

WAREHOUSE_ON_HAND_SQL = """SELECT w.warehouse_id, CAST(sum(i.quantity_in_stock) AS BIGINT) AS total_on_hand
FROM warehouses w JOIN stock_items i ON i.supplier_id = w.supplier_id GROUP BY w.warehouse_id
ORDER BY total_on_hand NULLS LAST, warehouse_id LIMIT 5"""

HEAVY_FAST_WAREHOUSES_SQL = f"""WITH {_WI}, {_RD}
SELECT w.warehouse_id, avg(j.w_heavy) AS avg_heavy_score, avg(j.d_fast) AS avg_fast_score
FROM warehouses w JOIN ({_IR}) j ON j.supplier_id = w.supplier_id GROUP BY w.warehouse_id
ORDER BY round(avg_heavy_score, 6) NULLS LAST, round(avg_fast_score, 6) NULLS LAST, warehouse_id LIMIT 5"""


def _reliability_sql(extra: str) -> str:
    return f"""WITH {_WI}, {_RD},
a AS (SELECT j.supplier_id, avg(j.d_low) AS avg_delay, stddev_pop(j.d_low) AS delay_stddev
      FROM ({_IR}) j JOIN warehouses w ON w.supplier_id = j.supplier_id GROUP BY 1)
SELECT a.supplier_id, s.supplier_name, a.avg_delay, a.delay_stddev
FROM a JOIN suppliers s ON s.supplier_id = a.supplier_id {extra}
ORDER BY round(a.delay_stddev, 6) NULLS LAST, a.supplier_id LIMIT 5"""


MEDIUM_GOODS_RELIABILITY_SQL = _reliability_sql("")
MEDIUM_GOODS_RELIABILITY_FILTERED_SQL = _reliability_sql(
    "WHERE a.supplier_id IN (SELECT i.supplier_id FROM stock_items i JOIN wi ON wi.label = i.weight_category "
    "WHERE wi.w_medium <= 1.0)")

EXPEDITE_HEAVY_SKUS_SQL = f"""WITH {_WI}, {_RD}
SELECT j.item_id, j.item_name, w.warehouse_id, j.review_id, j.w_heavy AS heavy_score, j.d_low AS delay_score
FROM ({_IR}) j JOIN warehouses w ON w.supplier_id = j.supplier_id
ORDER BY round(heavy_score, 6) NULLS LAST, round(delay_score, 6) NULLS LAST, item_id, warehouse_id, review_id
LIMIT 10"""

EXPEDITE_SKUS_PER_WAREHOUSE_SQL = f"""WITH {_WI}, {_RD},
c AS (SELECT w.warehouse_id, i.item_id, i.item_name, wi.w_heavy AS heavy_score,
             (SELECT avg(rd.d_low) FROM supplier_reviews r LEFT JOIN rd ON rd.label = r.transit_delay_category
              WHERE r.supplier_id = i.supplier_id) AS delay_score
      FROM warehouses w JOIN stock_items i ON i.supplier_id = w.supplier_id
      LEFT JOIN wi ON wi.label = i.weight_category),
r AS (SELECT *, row_number() OVER (PARTITION BY warehouse_id ORDER BY round(heavy_score, 6) NULLS LAST,
                                   round(delay_score, 6) NULLS LAST, item_id) AS rank FROM c)
SELECT warehouse_id, CAST(rank AS INT) AS rank, item_id, item_name, heavy_score, delay_score FROM r WHERE rank <= 10"""

DELAY_CONSISTENCY_OBSERVED_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT order_id, supplier_id, datediff('day', expected_delivery, {parsed_day('actual_delivery')}) AS late
      FROM purchase_orders),
j AS (SELECT o.supplier_id, {norm_label('i.weight_category')} AS cat, o.late
      FROM l JOIN o ON o.order_id = l.order_id JOIN stock_items i ON i.item_id = l.item_id WHERE o.late IS NOT NULL),
m AS (SELECT supplier_id, cat, avg(CAST(late AS DOUBLE)) AS m FROM j GROUP BY 1, 2),
a AS (SELECT supplier_id, max(m) - min(m) AS delay_range, stddev_pop(m) AS delay_stddev, avg(m) AS overall_avg_delay
      FROM m GROUP BY 1)
SELECT a.supplier_id, s.supplier_name, a.delay_range, a.delay_stddev, a.overall_avg_delay
FROM a JOIN suppliers s ON s.supplier_id = a.supplier_id
ORDER BY delay_range NULLS LAST, overall_avg_delay NULLS LAST, a.supplier_id LIMIT 10"""
