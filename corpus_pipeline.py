"""From raw documents to token files, in stages that each keep their result as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlens.llm import decontamination, mixing, near_dedup, token_files, toxicity
from chainlens.llm.batches import read, written
from chainlens.session import work_dir

#: Every stage takes (spark, docs, root) and works on all documents that the one before it kept.
STAGES = [
    ("toxicity", toxicity.drop_toxic),
    ("near duplicates", near_dedup.keep_one_of_each),
    ("benchmark items", decontamination.drop_leaks),
    ("mixing", mixing.repeat_to_shares),
    ("token files", token_files.write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``; returns each document's place in the token files."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = read(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, root), f"{folder}/{i}")
    return docs
