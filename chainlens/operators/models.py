"""Model training and scoring with Spark ML on stored vectors and order history."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_features(vec: Column, dimension: int) -> tuple[Column, Column]:
    """(usable, features): usable vectors have ``dimension`` finite elements; features is an ML vector."""
    usable = vec.isNotNull() & (F.size(vec) == dimension) & ~F.exists(
        vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(usable, F.lit(False)), array_to_vector(F.transform(vec, lambda x: x.cast("double")))


def fit_classifier(train: DataFrame, label: str, features: str = "features", max_iter: int = 50,
                   reg: float = 0.01):
    """Multinomial logistic regression from ``features`` to the string ``label``."""
    indexer = StringIndexer(inputCol=label, outputCol="__label", handleInvalid="skip").fit(train)
    lr = LogisticRegression(featuresCol=features, labelCol="__label", predictionCol="__pred",
                            probabilityCol="__prob", maxIter=max_iter, regParam=reg, family="multinomial")
    model = lr.fit(indexer.transform(train))
    back = IndexToString(inputCol="__pred", outputCol="predicted", labels=indexer.labels)
    return model, back


def classify(model, back, df: DataFrame) -> DataFrame:
    scored = back.transform(model.transform(df))
    return scored.withColumn("confidence", F.array_max(vector_to_array(F.col("__prob"))))


def fit_regressor(train: DataFrame, label: str, features: str = "features", reg: float = 0.01):
    lr = LinearRegression(featuresCol=features, labelCol=label, predictionCol="predicted", regParam=reg,
                          elasticNetParam=0.0, maxIter=50)
    return lr.fit(train)


def fit_binary(train: DataFrame, label: str, inputs: list[str], reg: float = 0.01):
    """Logistic regression on numeric ``inputs`` for a 0/1 ``label``; returns a fitted pipeline."""
    asm = VectorAssembler(inputCols=inputs, outputCol="__x", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="__x", labelCol=label, probabilityCol="__prob", predictionCol="__pred",
                            maxIter=100, regParam=reg)
    return Pipeline(stages=[asm, lr]).fit(train)


def positive_probability(model, df: DataFrame, out: str) -> DataFrame:
    return model.transform(df).withColumn(out, vector_to_array(F.col("__prob"))[1])
