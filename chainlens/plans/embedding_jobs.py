"""Embedding jobs over the stored text columns and category labels."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chainlens.operators import concepts as C
from chainlens.operators import embedding
from chainlens.plans.sqltext import encoder_ctes, label_score_ctes
from chainlens.session import finish_run, input_id, open_run, work_dir
from chainlens.sources import read_table


def embed_text_column_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write shipment reports with ``report_text_vector`` recomputed from the text."""
    reports = read_table(spark, root, "shipment_reports")
    embedding.embed_column(reports, "report_text", "report_text_vector").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def embed_text_column(spark: SparkSession, root: str) -> DataFrame:
    """Every shipment report's vector recomputed from its text with the hashing encoder."""
    out = embed_text_column_to(spark, root, work_dir(spark, "embed_text_column"))
    return out.select("report_id", "report_text_vector")


def embed_missing_vectors_to(spark: SparkSession, logs: DataFrame, out_dir: str, buckets: int = 8) -> DataFrame:
    """Backfill missing maintenance-log vectors into ``out_dir``, resuming a stopped run."""
    return embedding.backfill_restartable(logs, "log_id", "log_text", "log_text_vector", out_dir, buckets)


def embed_missing_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Maintenance logs with missing vectors filled; stored vectors kept as they are.

    A stopped run over the same stored logs resumes. After a complete one, or when logs have changed, the next starts afresh.
    """
    logs = read_table(spark, root, "maintenance_logs")
    runs = work_dir(spark, "embed_missing_vectors", input_id(spark, root, ["maintenance_logs"]))
    folder = os.path.join(runs, open_run(spark, runs))
    out = embed_missing_vectors_to(spark, logs, folder)
    finish_run(spark, folder)
    return out.select("log_id", "log_text_vector", "filled")


def embed_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each item with the vector of its weight-category label, each distinct label embedded once."""
    items = read_table(spark, root, "stock_items").select("item_id", "weight_category")
    return C.with_label_vectors(items, "weight_category", "weight_category_vector").select(
        "item_id", "weight_category", "weight_category_vector")


def concept_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each item's distance to 'heavy items', 'light items' and 'medium items'."""
    items = read_table(spark, root, "stock_items").select("item_id", "weight_category")
    scored = C.with_concept_scores(items, "weight_category", {
        "heavy_dist": C.HEAVY_ITEMS, "light_dist": C.LIGHT_ITEMS, "medium_dist": C.MEDIUM_ITEMS})
    return scored.select("item_id", "heavy_dist", "light_dist", "medium_dist")


def embed_with_encoder(df: DataFrame, text: str, out: str, encoder) -> DataFrame:
    """Any text column embedded with ``encoder`` (for example a model-file encoder)."""
    return embedding.embed_column(df, text, out, encoder)




# ---------------------------------------------------------------------------
# The same jobs stated in DuckDB SQL (test oracles)
# ---------------------------------------------------------------------------

EMBED_TEXT_COLUMN_SQL = f"""WITH {encoder_ctes("e", "SELECT report_id AS k, report_text AS text FROM shipment_reports")}
SELECT r.report_id, e.vec AS report_text_vector FROM shipment_reports r LEFT JOIN e ON e.k = r.report_id"""

EMBED_CATEGORIES_SQL = f"""WITH {encoder_ctes("e", "SELECT DISTINCT weight_category AS k, weight_category AS text "
                                               "FROM stock_items WHERE weight_category IS NOT NULL")}
SELECT i.item_id, i.weight_category, e.vec AS weight_category_vector
FROM stock_items i LEFT JOIN e ON e.k = i.weight_category"""

CONCEPT_SCORES_SQL = f"""WITH {label_score_ctes("w", "stock_items", "weight_category",
                                               {"heavy_dist": C.HEAVY_ITEMS, "light_dist": C.LIGHT_ITEMS,
                                                "medium_dist": C.MEDIUM_ITEMS})}
SELECT i.item_id, w.heavy_dist, w.light_dist, w.medium_dist
FROM stock_items i LEFT JOIN w ON w.label = i.weight_category"""
