"""Row-level table operations applied to the stored tables.

These are the building blocks the catalog jobs are made of, each run over a
whole table: appending rows with omitted columns, overwriting columns by key,
per-row distances to a stored question, and writing vectors as text and
reading them back with a length check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions import vectors as V
from chainlens.operators import maintenance, search
from chainlens.plans.catalog import ITEM_VALUES
from chainlens.plans.search_queries import PROBE_QUESTION
from chainlens.plans.sqltext import cosine, euclid, manhattan
from chainlens.sources import read_table


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Items first seen in the change feed appended to the catalog; columns they lack become NULL.

    Only keys absent from the catalog are appended, the latest change of each
    new item supplying its values.
    """
    items = read_table(spark, root, "stock_items")
    changes = read_table(spark, root, "stock_item_changes")
    latest = maintenance.latest_per_key(changes, "item_id", ["changed_at", "change_id"], ITEM_VALUES)
    fresh = maintenance.append_new_keys(items, latest.select("item_id", *ITEM_VALUES), "item_id")
    return items.unionByName(fresh, allowMissingColumns=True)


def update_by_key(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with the four changeable columns overwritten by each item's latest change.

    Rows without a change are untouched; NULL values in a change are applied.
    Keys that exist only in the change feed are not added.
    """
    items = read_table(spark, root, "stock_items")
    changes = read_table(spark, root, "stock_item_changes")
    latest = maintenance.latest_per_key(changes, "item_id", ["changed_at", "change_id"], ITEM_VALUES)
    return maintenance.update_by_key(items, latest, "item_id", ITEM_VALUES)


def _distance_to_question(spark: SparkSession, root: str, metric: str) -> DataFrame:
    probe = search.probe_vector(read_table(spark, root, "user_questions"), PROBE_QUESTION)
    reviews = read_table(spark, root, "supplier_reviews").select("review_id", "supply_review_vector")
    if probe is None:
        return reviews.select("review_id", F.lit(None).cast("double").alias("distance"))
    return search.scored(reviews, "supply_review_vector", probe, metric).select("review_id", "distance")


def distance_euclidean(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance of every review vector to stored question 7 (NULL where undefined)."""
    return _distance_to_question(spark, root, "euclidean")


def distance_manhattan(spark: SparkSession, root: str) -> DataFrame:
    """Manhattan distance of every review vector to stored question 7."""
    return _distance_to_question(spark, root, "manhattan")


def distance_cosine(spark: SparkSession, root: str) -> DataFrame:
    """Cosine distance of every review vector to stored question 7 (NULL for zero vectors)."""
    return _distance_to_question(spark, root, "cosine")


def to_vector(spark: SparkSession, root: str, dimension: int = 64) -> DataFrame:
    """Report vectors written as JSON text and parsed back into checked ``array<float>`` vectors.

    ``vector_text`` is the text form; ``vector`` the parsed value, NULL for
    malformed text or a length other than ``dimension``.
    """
    reports = read_table(spark, root, "shipment_reports").select("report_id", "report_text_vector")
    text = reports.select("report_id", V.to_text(F.col("report_text_vector")).alias("vector_text"))
    return text.withColumn("vector", V.from_text(F.col("vector_text"), dimension))


_P7 = "(SELECT question_vector AS v FROM user_questions WHERE question_id = 7)"


def _distance_sql(fn) -> str:
    return f"""SELECT r.review_id, {fn('r.supply_review_vector', 'p.v')} AS distance
FROM supplier_reviews r LEFT JOIN {_P7} p ON true"""


DISTANCE_EUCLIDEAN_SQL = _distance_sql(euclid)
DISTANCE_MANHATTAN_SQL = _distance_sql(manhattan)
DISTANCE_COSINE_SQL = _distance_sql(cosine)

UPDATE_BY_KEY_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) AS rn
                          FROM stock_item_changes) WHERE rn = 1)
SELECT i.item_id,
       CASE WHEN w.item_id IS NOT NULL THEN w.item_name ELSE i.item_name END AS item_name, i.item_type,
       CASE WHEN w.item_id IS NOT NULL THEN w.unit_price ELSE i.unit_price END AS unit_price,
       CASE WHEN w.item_id IS NOT NULL THEN w.quantity_in_stock ELSE i.quantity_in_stock END AS quantity_in_stock,
       i.supplier_id,
       CASE WHEN w.item_id IS NOT NULL THEN w.weight_category ELSE i.weight_category END AS weight_category
FROM stock_items i LEFT JOIN w ON w.item_id = i.item_id"""

APPEND_ROWS_SQL = """
WITH w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) AS rn
                          FROM stock_item_changes) WHERE rn = 1)
SELECT * FROM stock_items
UNION ALL
SELECT item_id, item_name, NULL AS item_type, unit_price, quantity_in_stock, NULL AS supplier_id, weight_category
FROM w WHERE item_id NOT IN (SELECT item_id FROM stock_items)"""
