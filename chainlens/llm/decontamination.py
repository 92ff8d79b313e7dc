"""Finding short benchmark items inside long documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm.batches import read, written
from chainlens.session import work_dir

SHINGLE = 5
CONTAINMENT = 0.8
#: Rows of three longs at most that may be broadcast.
BROADCAST_ROWS = 2_000_000


def shingles(texts: DataFrame, key: str, size: int = SHINGLE) -> DataFrame:
    """``key`` and a hash of each run of ``size`` words of ``text``, in lower case; no row where the text has fewer words."""
    words = F.split(F.btrim(F.lower("text"), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    each = texts.select(key, words.alias("words")).where(F.size("words") >= size).select(key, "words", F.posexplode("words").alias("at", "_"))
    run = F.xxhash64(*(F.get("words", F.col("at") + i) for i in range(size)))
    return each.where(F.col("at") <= F.size("words") - size).select(key, run.alias("shingle"))


def _small(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if a count proves it small; it must be stored, so that counting is cheap."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, size: int = SHINGLE) -> DataFrame:
    """Pairs of a document and an item of which it holds a share of at least ``containment``, in ``size``-word shingles.

    Items are partitioned by size. In each partition an item is searched by as many of
    its smallest hashes (its MinHash sketch) as it takes for a document that holds
    enough of the item to hold one of them, whatever the document's length. The pairs
    found are verified by counting shared shingles exactly.

    Returns doc_id, item_id, shared (shingles) and containment. Items or documents with
    fewer than ``size`` words match nothing, nor do rows with NULL ids or texts. Rows with
    one doc_id count as one document, rows with one item_id as one item. Other columns are ignored.
    """
    folder = work_dir(docs.sparkSession, "contained-items")
    parts = shingles(items.where("item_id is not null"), "item_id", size).distinct()
    parts = written(parts, f"{folder}/items")
    sizes = parts.groupBy("item_id").agg(F.count("*").alias("n"), F.sort_array(F.collect_set("shingle")).alias("all"))
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1  # of the item's size partition
    missing = F.floor(largest * (1 - containment) + 1e-9).cast("int")
    sketches = written(sizes.select("item_id", "n", F.explode(F.slice("all", F.lit(1), missing + 1)).alias("shingle")), f"{folder}/sketches")

    texts = docs.where("doc_id is not null").select("doc_id", "text")
    pairs = written(shingles(texts, "doc_id", size).join(_small(sketches), "shingle").select("doc_id", "item_id", "n").distinct(), f"{folder}/pairs")

    met = texts.join(_small(pairs.select("doc_id").distinct()), "doc_id", "left_semi")
    held = shingles(met, "doc_id", size).join(_small(parts), "shingle")
    held = held.distinct().groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"))
    share = F.col("shared") / F.col("n")
    return held.join(pairs, ["doc_id", "item_id"]).where(share >= containment).select("doc_id", "item_id", "shared", share.alias("containment"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents give away."""
    return contained_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contained_items(docs, read(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
