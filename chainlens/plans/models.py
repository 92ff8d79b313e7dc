"""Learned models: delay category and rating from review vectors, late-delivery risk from orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.text import normalize_label
from chainlens.operators import models as M
from chainlens.plans.reports import OPEN_STATUSES
from chainlens.functions.dates import parse_date_text
from chainlens.sources import read_table

DELAY_CLASSES = ("low delay", "medium delay", "high delay")


def _review_features(spark: SparkSession, root: str, dimension: int = 64) -> DataFrame:
    reviews = read_table(spark, root, "supplier_reviews")
    usable, feats = M.vector_features(F.col("supply_review_vector"), dimension)
    return reviews.withColumn("usable", usable).where("usable").withColumn("features", feats)


def delay_category_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predict the transit-delay category of reviews that have none of the three standard labels.

    Trained on reviews whose label, trimmed and lower-cased, is 'low delay',
    'medium delay' or 'high delay'; applied to the others with a usable vector.
    """
    df = _review_features(spark, root).withColumn("label", normalize_label("transit_delay_category"))
    known = F.col("label").isin(*DELAY_CLASSES)
    model, back = M.fit_classifier(df.where(known), "label")
    scored = M.classify(model, back, df.where(~F.coalesce(known, F.lit(False))))
    return scored.select("review_id", "transit_delay_category", F.col("predicted").alias("predicted_category"),
                         "confidence")


def rating_from_review_model(spark: SparkSession, root: str) -> DataFrame:
    """Predict the rating of reviews whose rating is missing, from their vectors (clipped to 0..5)."""
    df = _review_features(spark, root).withColumn("y", F.col("rating").cast("double"))
    model = M.fit_regressor(df.where(F.col("y").isNotNull()), "y")
    scored = model.transform(df.where(F.col("y").isNull()))
    return scored.select("review_id", F.least(F.greatest(F.col("predicted"), F.lit(0.0)), F.lit(5.0)).alias(
        "predicted_rating"))


def late_delivery_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Risk that each open order arrives late, learned from delivered orders.

    Features: promised lead time, order month and the supplier's late rate
    over its delivered orders (leaving the order itself out when training).
    """
    orders = read_table(spark, root, "purchase_orders")
    day = parse_date_text(F.col("actual_delivery")).getField("day")
    o = orders.withColumn("actual_day", day).withColumn(
        "lead_days", F.datediff("expected_delivery", "order_date").cast("double")).withColumn(
        "month", F.month("order_date").cast("double"))
    delivered = o.where(F.col("actual_day").isNotNull() & F.col("expected_delivery").isNotNull()).withColumn(
        "late", (F.datediff("actual_day", "expected_delivery") > 0).cast("double"))
    rates = delivered.groupBy("supplier_id").agg(F.sum("late").alias("late_n"), F.count(F.lit(1)).alias("n"))
    overall = F.lit(0.5)
    train = delivered.join(rates, "supplier_id", "left").withColumn(
        "supplier_late_rate",
        F.when(F.col("n") > 1, (F.col("late_n") - F.col("late")) / (F.col("n") - 1)).otherwise(overall))
    inputs = ["lead_days", "month", "supplier_late_rate"]
    train = train.na.fill(0.0, subset=inputs)
    model = M.fit_binary(train, "late", inputs)
    open_orders = o.where(normalize_label("status").isin(*OPEN_STATUSES) & F.col("actual_day").isNull())
    open_orders = open_orders.join(rates, "supplier_id", "left").withColumn(
        "supplier_late_rate", F.when(F.col("n") > 0, F.col("late_n") / F.col("n")).otherwise(overall))
    open_orders = open_orders.na.fill(0.0, subset=inputs)
    scored = M.positive_probability(model, open_orders, "late_risk")
    return scored.select("order_id", "supplier_id", "status", "late_risk")
