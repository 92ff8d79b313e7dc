"""Vector search jobs over reports, reviews and maintenance logs.

The probe is a stored question (question 7 by default). Distances are exact;
see ``chainlens.operators.search`` for how the plans avoid global sorts and
pair explosions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions import vectors as V
from chainlens.operators import search
from chainlens.plans.sqltext import cosine, euclid, manhattan
from chainlens.sources import read_table

PROBE_QUESTION = 7


def _probe(spark: SparkSession, root: str, question_id: int) -> list[float] | None:
    return search.probe_vector(read_table(spark, root, "user_questions"), question_id)


def nearest_shipment_report(spark: SparkSession, root: str, question_id: int = PROBE_QUESTION) -> DataFrame:
    """The shipment report nearest the stored question, by Euclidean distance."""
    reports = read_table(spark, root, "shipment_reports")
    best = search.nearest(reports, "report_text_vector", _probe(spark, root, question_id), 1, "euclidean", "report_id")
    return best.select("report_id", "shipment_id", "report_text", "report_date", "submitted_by")


def nearest_supplier_review(spark: SparkSession, root: str, question_id: int = PROBE_QUESTION) -> DataFrame:
    """The supplier review nearest the stored question, by Manhattan distance."""
    reviews = read_table(spark, root, "supplier_reviews")
    best = search.nearest(reviews, "supply_review_vector", _probe(spark, root, question_id), 1, "manhattan",
                          "review_id")
    return best.select("review_id", "supplier_id", "review_text", "rating", "review_date", "submitted_by")


def hybrid_review_search(spark: SparkSession, root: str, question_id: int = PROBE_QUESTION, k: int = 2) -> DataFrame:
    """Reviews ranked by 0.7 x cosine similarity to the question + 0.3 x rating / 5; best two."""
    reviews = read_table(spark, root, "supplier_reviews")
    best = search.hybrid(reviews, "supply_review_vector", _probe(spark, root, question_id), "rating", k, "review_id")
    return best.select("review_id", "supplier_id", "review_text", "rating", "review_date", "submitted_by",
                       "hybrid_score")


def knn_batch(spark: SparkSession, root: str) -> DataFrame:
    """For every stored question with a vector, its nearest shipment report (Euclidean)."""
    reports = read_table(spark, root, "shipment_reports")
    questions = read_table(spark, root, "user_questions")
    top = search.batch_top_k(reports, "report_id", "report_text_vector", questions, "question_id",
                             "question_vector", 1, "euclidean")
    return top.select(F.col("probe_key").alias("question_id"), F.col("corpus_key").alias("report_id"),
                      F.col("score").alias("distance"))


def hybrid_search_all_questions(spark: SparkSession, root: str, k: int = 2) -> DataFrame:
    """The hybrid review search for every stored question in one pass; best two per question."""
    reviews = read_table(spark, root, "supplier_reviews")
    questions = read_table(spark, root, "user_questions")
    top = search.batch_top_k(reviews, "review_id", "supply_review_vector", questions, "question_id",
                             "question_vector", k, "hybrid", rating="rating")
    return top.select(F.col("probe_key").alias("question_id"), F.col("rank").cast("int"),
                      F.col("corpus_key").alias("review_id"), F.col("score").alias("hybrid_score"))


def nearest_reviews_per_supplier(spark: SparkSession, root: str, question_id: int = PROBE_QUESTION,
                                 k: int = 3) -> DataFrame:
    """Per supplier, the three reviews nearest the question by cosine distance.

    The rank filter over a window is planned with a partial per-partition group
    limit before the shuffle, so a supplier holding a large share of reviews
    only ships k rows per input partition.
    """
    probe = _probe(spark, root, question_id)
    reviews = read_table(spark, root, "supplier_reviews").select("review_id", "supplier_id", "supply_review_vector")
    if probe is None:
        return spark.createDataFrame([], "supplier_id bigint, rank int, review_id bigint, distance double")
    scored = search.scored(reviews.where(F.col("supplier_id").isNotNull()), "supply_review_vector", probe, "cosine")
    scored = scored.where(F.col("distance").isNotNull())
    w = Window.partitionBy("supplier_id").orderBy(V.rounded(F.col("distance")), F.col("review_id"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("supplier_id", F.col("rank").cast("int"), "review_id", "distance")


def nearest_maintenance_logs(spark: SparkSession, root: str, question_id: int = PROBE_QUESTION,
                             k: int = 10) -> DataFrame:
    """The ten maintenance logs nearest the question by Euclidean distance, ranked from 1."""
    logs = read_table(spark, root, "maintenance_logs").select("log_id", "item_id", "log_text", "log_text_vector")
    best = search.nearest(logs, "log_text_vector", _probe(spark, root, question_id), k, "euclidean", "log_id")
    w = Window.orderBy(V.rounded(F.col("distance")), F.col("log_id"))
    # At most k rows reach this window, so its single partition is bounded.
    return best.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "log_id", "item_id", "log_text", "distance")


# ---------------------------------------------------------------------------
# The same searches stated in DuckDB SQL (test oracles)
# ---------------------------------------------------------------------------

_P7 = "(SELECT question_vector AS v FROM user_questions WHERE question_id = 7 AND question_vector IS NOT NULL)"

NEAREST_SHIPMENT_REPORT_SQL = f"""
WITH s AS (SELECT r.*, {euclid('r.report_text_vector', 'p.v')} AS d FROM shipment_reports r, {_P7} p)
SELECT report_id, shipment_id, report_text, report_date, submitted_by FROM s
WHERE d IS NOT NULL ORDER BY round(d, 6), report_id LIMIT 1"""

NEAREST_SUPPLIER_REVIEW_SQL = f"""
WITH s AS (SELECT r.*, {manhattan('r.supply_review_vector', 'p.v')} AS d FROM supplier_reviews r, {_P7} p)
SELECT review_id, supplier_id, review_text, rating, review_date, submitted_by FROM s
WHERE d IS NOT NULL ORDER BY round(d, 6), review_id LIMIT 1"""

_HYBRID = "0.7 * (1.0 - {c}) + 0.3 * (CAST(rating AS DOUBLE) / 5.0)"

HYBRID_REVIEW_SEARCH_SQL = f"""
WITH s AS (SELECT r.*, {_HYBRID.format(c=cosine('r.supply_review_vector', 'p.v'))} AS hybrid_score
           FROM supplier_reviews r, {_P7} p)
SELECT review_id, supplier_id, review_text, rating, review_date, submitted_by, hybrid_score FROM s
WHERE hybrid_score IS NOT NULL ORDER BY round(hybrid_score, 6) DESC, review_id LIMIT 2"""

KNN_BATCH_SQL = f"""
WITH s AS (SELECT q.question_id, r.report_id, {euclid('r.report_text_vector', 'q.question_vector')} AS distance
           FROM user_questions q, shipment_reports r WHERE q.question_vector IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(distance, 6), report_id) AS rn
      FROM s WHERE distance IS NOT NULL)
SELECT question_id, report_id, distance FROM k WHERE rn = 1"""

HYBRID_SEARCH_ALL_QUESTIONS_SQL = f"""
WITH s AS (SELECT q.question_id, r.review_id,
                  {_HYBRID.format(c=cosine('r.supply_review_vector', 'q.question_vector'))} AS hybrid_score
           FROM user_questions q, supplier_reviews r WHERE q.question_vector IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY round(hybrid_score, 6) DESC, review_id) AS rn
      FROM s WHERE hybrid_score IS NOT NULL)
SELECT question_id, CAST(rn AS INT) AS rank, review_id, hybrid_score FROM k WHERE rn <= 2"""

NEAREST_REVIEWS_PER_SUPPLIER_SQL = f"""
WITH s AS (SELECT r.supplier_id, r.review_id, {cosine('r.supply_review_vector', 'p.v')} AS distance
           FROM supplier_reviews r, {_P7} p WHERE r.supplier_id IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY round(distance, 6), review_id) AS rn
      FROM s WHERE distance IS NOT NULL)
SELECT supplier_id, CAST(rn AS INT) AS rank, review_id, distance FROM k WHERE rn <= 3"""

NEAREST_MAINTENANCE_LOGS_SQL = f"""
WITH s AS (SELECT l.log_id, l.item_id, l.log_text, {euclid('l.log_text_vector', 'p.v')} AS distance
           FROM maintenance_logs l, {_P7} p),
k AS (SELECT *, row_number() OVER (ORDER BY round(distance, 6), log_id) AS rn FROM s WHERE distance IS NOT NULL)
SELECT CAST(rn AS INT) AS rank, log_id, item_id, log_text, distance FROM k WHERE rn <= 10"""
