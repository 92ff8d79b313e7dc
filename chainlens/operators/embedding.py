"""Embedding jobs: fill vector columns from text, in bulk and restartably.

The default encoder is the hashing encoder (a Spark expression); any
``Column -> Column`` function can be passed instead, e.g. ``onnx_encoder``
which runs a sentence-embedding model file on the executors.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from chainlens.functions.encoder import hash_encode
from chainlens.operators.maintenance import append_new_keys
from chainlens.session import committed, ship_package

Encoder = Callable[[Column], Column]


def embed_column(df: DataFrame, text: str, out: str, encoder: Encoder = hash_encode) -> DataFrame:
    """Recompute ``out`` for every row from ``text``; stored vectors are ignored."""
    return df.withColumn(out, encoder(F.col(text)))


def backfill(df: DataFrame, text: str, vector: str, encoder: Encoder = hash_encode,
             flag: str = "filled") -> DataFrame:
    """Keep stored vectors; compute only the missing ones. ``flag`` marks rows computed now."""
    fresh = F.when(F.col(vector).isNull(), encoder(F.col(text)))
    return (df.withColumn("__fresh", fresh)
            .withColumn(flag, F.col("__fresh").isNotNull())
            .withColumn(vector, F.coalesce(F.col(vector), F.col("__fresh")))
            .drop("__fresh"))


def backfill_restartable(df: DataFrame, key: str, text: str, vector: str, out_dir: str, buckets: int = 8,
                         encoder: Encoder = hash_encode, flag: str = "filled") -> DataFrame:
    """Backfill missing vectors in key buckets, each committed as its own write.

    One pass splits the input: rows that already have a vector go to
    ``kept`` untouched, rows without one to ``todo/bucket=<b>``. Each bucket is
    then embedded and committed separately, reading only its own partition. A
    run that stops part-way resumes with the steps not yet committed, so
    finished work is never redone and stored vectors are never recomputed.
    """
    spark = df.sparkSession
    split_dir = os.path.join(out_dir, "split")
    if not committed(spark, split_dir):
        missing = F.col(vector).isNull()
        tagged = df.withColumn("__part", F.when(missing, F.concat(F.lit("todo-"), F.pmod(
            F.xxhash64(F.col(key)), F.lit(buckets)).cast("string"))).otherwise(F.lit("kept")))
        tagged.write.mode("overwrite").partitionBy("__part").parquet(split_dir)
    split = spark.read.parquet(split_dir)
    for b in range(buckets):
        path = os.path.join(out_dir, "done", f"bucket={b}")
        if committed(spark, path):
            continue
        todo = split.where(F.col("__part") == f"todo-{b}").drop("__part")
        backfill(todo, text, vector, encoder, flag).write.mode("overwrite").parquet(path)
    kept = split.where(F.col("__part") == "kept").drop("__part").withColumn(flag, F.lit(False))
    done = spark.read.schema(kept.schema).parquet(os.path.join(out_dir, "done"))
    return kept.unionByName(done.select(*kept.columns))


def append_embedded(stored: DataFrame, rows: DataFrame, key: str, text: str, vector: str, out_path: str,
                    encoder: Encoder = hash_encode) -> int:
    """Append rows whose key is new, with vectors computed from their text.

    Rows whose key already exists are refused, so running the same append
    again adds nothing. Existing rows are not re-embedded. Returns the number
    of rows appended.
    """
    fresh = append_new_keys(stored, rows, key)
    fresh = embed_column(fresh, text, vector, encoder).select(*stored.columns)
    fresh = fresh.persist()
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(out_path)
    fresh.unpersist()
    return n


# ---------------------------------------------------------------------------
# Model-file encoder
# ---------------------------------------------------------------------------

TOKEN_RE = r"[a-z0-9]+"


def hashed_counts(texts: pd.Series, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bag-of-hashed-token counts (rows x buckets) and a mask of texts with a token."""
    import re
    import zlib

    pat = re.compile(TOKEN_RE)
    mat = np.zeros((len(texts), buckets), dtype=np.float32)
    has = np.zeros(len(texts), dtype=bool)
    for i, t in enumerate(texts):
        if t is None or not isinstance(t, str):
            continue
        toks = pat.findall(t.lower())
        if not toks:
            continue
        has[i] = True
        for tok in toks:
            mat[i, zlib.crc32(tok.encode("utf-8")) % buckets] += 1.0
    return mat, has


def onnx_encoder(model_path: str, buckets: int, input_name: str = "features", output_name: str = "embedding",
                 batch_size: int = 512) -> Encoder:
    """A ``Column -> Column`` encoder that runs an ONNX model file on the executors.

    The model takes hashed token counts (``float32[batch, buckets]``) and
    returns one vector per text; the result is L2-normalised. The file is
    shipped with ``SparkContext.addFile`` and each Python worker opens one
    inference session, reused for every Arrow batch it receives. Texts without
    a token get NULL.
    """
    from pyspark import SparkFiles
    from pyspark.sql import SparkSession as _S

    spark = _S.getActiveSession()
    ship_package(spark)
    spark.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    @F.pandas_udf(ArrayType(FloatType()))
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import onnxruntime as ort

        session = ort.InferenceSession(SparkFiles.get(name), providers=["CPUExecutionProvider"])
        for texts in batches:
            out: list = [None] * len(texts)
            for start in range(0, len(texts), batch_size):
                chunk = texts.iloc[start:start + batch_size]
                feats, has = hashed_counts(chunk, buckets)
                if not has.any():
                    continue
                emb = session.run([output_name], {input_name: feats[has]})[0].astype(np.float64)
                norms = np.linalg.norm(emb, axis=1)
                idx = np.nonzero(has)[0]
                for j, row, nrm in zip(idx, emb, norms):
                    out[start + j] = (row / nrm).astype(np.float32) if nrm > 0 else None
            yield pd.Series(out, dtype=object)

    return lambda c: encode(c)
