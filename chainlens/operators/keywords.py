"""An inverted index over texts, stored as Parquet, and BM25 search in it.

``postings`` has a row for each text and different word, sorted by word, so that a search skips
the pages of all other words; a frequent word spans many files. ``words`` holds in how
many texts each word occurs, ``totals`` the number of texts and their mean length.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions import vectors as V
from chainlens.functions.encoder import tokens

#: How soon repeated words stop counting, and how much the length of a text matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: With more different words in the questions, the whole index is read.
MOST_FILTERED = 1000


def write_index(texts: DataFrame, folder: str) -> None:
    """Index ``texts`` (``table_name``, ``row_key``, ``text``) in ``folder``. Texts without a word are left out."""
    words = texts.select("table_name", "row_key", tokens(F.col("text")).alias("found")).where("size(found) > 0")
    each = words.select("table_name", "row_key", F.size("found").alias("length"), F.explode("found").alias("word"))
    postings = each.groupBy("word", "table_name", "row_key", "length").agg(F.count("*").alias("times"))
    order = ["word", "table_name", "row_key"]
    postings.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{folder}/postings")
    stored = texts.sparkSession.read.parquet(f"{folder}/postings")
    stored.groupBy("word").agg(F.count("*").alias("texts")).write.parquet(f"{folder}/words")
    words.agg(F.count("*").alias("n"), F.avg(F.size("found")).alias("mean_length")).write.parquet(f"{folder}/totals")


def _any_of(word: Column, wanted: list[str]) -> Column:
    """A filter that the Parquet reader applies to its statistics; it takes lists of up to ten values."""
    return reduce(or_, (word.isin(wanted[i : i + 10]) for i in range(0, len(wanted), 10)), F.lit(False))


def search_index(spark: SparkSession, folder: str, questions: DataFrame, k: int) -> DataFrame:
    """The k best texts for each question (``question_id``, ``question_text``) by BM25.

    Returns question_id, rank, table_name, row_key and score. Scores are ranked when rounded to 6 places, ties
    by table and key. Texts without a word of the question never appear.
    """
    n, mean_length = spark.read.parquet(f"{folder}/totals").first()
    asked = questions.select("question_id", F.explode(F.array_distinct(tokens(F.col("question_text")))).alias("word"))
    wanted = [r.word for r in asked.select("word").distinct().limit(MOST_FILTERED + 1).collect()]
    postings, words = (spark.read.parquet(f"{folder}/{name}") for name in ("postings", "words"))
    if len(wanted) <= MOST_FILTERED:
        postings, words = (df.where(_any_of(df.word, sorted(wanted))) for df in (postings, words))
    weight = F.log(1 + (n - F.col("texts") + 0.5) / (F.col("texts") + 0.5))
    asked = asked.join(words, "word").select("question_id", "word", weight.alias("weight"))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    part = F.col("weight") * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
    scores = postings.join(asked, "word").groupBy("question_id", "table_name", "row_key").agg(F.sum(part).alias("score"))
    best = Window.partitionBy("question_id").orderBy(V.rounded(F.col("score")).desc(), "table_name", "row_key")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "question_id", "rank", "table_name", "row_key", "score")
