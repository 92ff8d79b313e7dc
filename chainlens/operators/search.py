"""Exact nearest-neighbour and hybrid search over vector columns.

Scoring runs on Arrow batches with NumPy (``mapInArrow``): at scale this is
several times faster per row than Spark's interpreted array lambdas, which stay
available as column expressions in ``chainlens.functions.vectors``.

Single-probe searches score only key, vector and rating, keep each batch's own
top k and merge them with ``orderBy(...).limit(k)``, which Spark plans as a
per-partition top-k followed by a merge of k rows per partition
(``TakeOrderedAndProject``), never a global sort. The other columns are read
for the winning keys alone. Multi-probe searches score
each batch against the probe matrix and keep a partial top-k per probe, so no
row per (probe, corpus) pair is ever materialised; a final window keeps the
best k.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from chainlens.functions import vectors as V
from chainlens.operators.broadcast import bounded_collect
from chainlens.session import ship_package

MAX_PROBES_PER_PASS = 10_000
RANK = "__rank"


def probe_vector(questions: DataFrame, question_id: int, key: str = "question_id",
                 vector: str = "question_vector") -> list[float] | None:
    """The stored vector of one question, or None if the question or its vector is missing.

    The key is unique, so at most one row (one vector) reaches the driver.
    """
    rows = bounded_collect(questions.where(F.col(key) == F.lit(question_id)).select(vector), 1)
    if not rows or rows[0][0] is None:
        return None
    return [float(x) if x is not None else None for x in rows[0][0]]


def _empty_like(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def _batch_scores(batch: pa.RecordBatch, vector: str, probe: np.ndarray, kind: str, rating: str | None,
                  weight: float, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """(scores, defined) of every row of a batch against one probe.

    A score is undefined (SQL NULL) for a NULL vector, another length, a NULL
    element, a zero norm (cosine, hybrid) or a NULL rating (hybrid). A NaN
    element gives a defined NaN distance, as it does in SQL.
    """
    n = len(probe)
    vecs = batch.column(vector)
    lengths = pc.fill_null(pc.list_value_length(vecs), -1).to_numpy(zero_copy_only=False)
    scores = np.full(batch.num_rows, np.nan)
    defined = np.zeros(batch.num_rows, dtype=bool)
    idx = np.nonzero(lengths == n)[0]
    if idx.size == 0:
        return scores, defined
    flat = pc.list_flatten(vecs.take(pa.array(idx)))
    ok = ~flat.is_null().to_numpy(zero_copy_only=False).reshape(-1, n).any(axis=1)
    mat = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, n)
    ratings = None
    if rating is not None:
        ratings = pc.cast(batch.column(rating), pa.float64()).to_numpy(zero_copy_only=False)[idx]
        ok &= ~np.isnan(ratings)
    s = _scores(kind, mat, probe, ratings, weight, scale)
    if kind in ("cosine", "hybrid"):
        ok &= ~np.isnan(s)  # zero norm
    scores[idx[ok]] = s[ok]
    defined[idx[ok]] = True
    return scores, defined


def _scan(probe: np.ndarray, vector: str, key: str, kind: str, k: int | None, out: str, rating: str | None,
          weight: float, scale: float):
    """Batch function adding the score column.

    With ``k``, only each batch's k best defined rows are kept, and ``RANK`` tells how they compare.
    """
    descending = kind == "hybrid"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            s, defined = _batch_scores(batch, vector, probe, kind, rating, weight, scale)
            if k is None:
                col = pa.array(s, mask=~defined)
                yield pa.RecordBatch.from_arrays(list(batch.columns) + [col], names=batch.schema.names + [out])
                continue
            idx = np.nonzero(defined)[0]
            if idx.size == 0:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)[idx]
            r = np.floor(s[idx] * 1e6 + 0.5)  # the score in millionths, halves up
            r = -r if descending else r
            best = np.lexsort((keys, r))[:k]
            sel = batch.take(pa.array(idx[best]))
            yield pa.RecordBatch.from_arrays(list(sel.columns) + [pa.array(s[idx[best]]), pa.array(r[best])],
                                             names=batch.schema.names + [out, RANK])

    return run


def _with_score_schema(df: DataFrame, out: str) -> StructType:
    return StructType(list(df.schema.fields) + [StructField(out, DoubleType(), True)])


def scored(df: DataFrame, vector: str, probe: list[float], kind: str, out: str = "distance",
           rating: str | None = None, weight: float = 0.7, scale: float = 5.0) -> DataFrame:
    """``df`` with a column holding each row's score against ``probe`` (NULL where undefined)."""
    ship_package(df.sparkSession)
    fn = _scan(np.array(probe, dtype=np.float64), vector, df.columns[0], kind, None, out, rating, weight, scale)
    return df.mapInArrow(fn, _with_score_schema(df, out))


def top_k_scan(df: DataFrame, vector: str, probe: list[float], k: int, kind: str, key: str,
               out: str = "distance", rating: str | None = None, weight: float = 0.7,
               scale: float = 5.0) -> DataFrame:
    """The k best rows of ``df`` against one probe, with their score in ``out``.

    Each Arrow batch keeps its own k best rows; they are ranked on the score
    rounded to 6 places (smallest first, largest for 'hybrid'), ties to the
    lower key. Rows without a score are never returned. ``key`` must be unique
    and not NULL; at most k keys reach the driver, which fetches their rows.
    """
    ship_package(df.sparkSession)
    fn = _scan(np.array(probe, dtype=np.float64), vector, key, kind, k, out, rating, weight, scale)

    def best(rows: DataFrame) -> DataFrame:
        schema = StructType([*_with_score_schema(rows, out).fields, StructField(RANK, DoubleType(), True)])
        return rows.where(F.col(vector).isNotNull()).mapInArrow(fn, schema).orderBy(RANK, key).limit(k)

    winners = [r[0] for r in best(df.select(*dict.fromkeys(c for c in (key, vector, rating) if c))).select(key).collect()]
    return best(df.where(F.col(key).isin(winners))).drop(RANK)


def nearest(df: DataFrame, vector: str, probe: list[float] | None, k: int, metric: str, key: str,
            out: str = "distance") -> DataFrame:
    """The k rows nearest ``probe``; ranked on the distance rounded to 6 places, ties to the lower key.

    Rows whose distance is NULL (NULL vector, other length) are never returned.
    """
    if probe is None or any(x is None for x in probe):
        return _empty_like(df).withColumn(out, F.lit(None).cast("double"))
    return top_k_scan(df, vector, probe, k, metric.lower(), key, out)


def hybrid(df: DataFrame, vector: str, probe: list[float] | None, rating: str, k: int, key: str,
           scale: float = 5.0, weight: float = 0.7, out: str = "hybrid_score") -> DataFrame:
    """The k rows with the highest hybrid score (rounded to 6 places), ties to the lower key."""
    if probe is None or any(x is None for x in probe):
        return _empty_like(df).withColumn(out, F.lit(None).cast("double"))
    return top_k_scan(df, vector, probe, k, "hybrid", key, out, rating=rating, weight=weight, scale=scale)


# ---------------------------------------------------------------------------
# Many probes at once
# ---------------------------------------------------------------------------

def _probe_groups(probes: list[tuple[int, list[float]]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    groups: dict[int, list[tuple[int, list[float]]]] = {}
    for pid, vec in probes:
        if vec is None or any(x is None for x in vec):
            continue
        groups.setdefault(len(vec), []).append((pid, vec))
    return {
        n: (np.array([p for p, _ in rows], dtype=np.int64), np.array([v for _, v in rows], dtype=np.float64))
        for n, rows in groups.items()
    }


def _scores(kind: str, mat: np.ndarray, probe: np.ndarray, rating: np.ndarray | None,
            weight: float, scale: float) -> np.ndarray:
    with np.errstate(all="ignore"):
        if kind == "euclidean":
            return np.sqrt(((mat - probe) ** 2).sum(axis=1))
        if kind == "manhattan":
            return np.abs(mat - probe).sum(axis=1)
        denom = np.sqrt((mat * mat).sum(axis=1)) * np.sqrt((probe * probe).sum())
        cos_dist = np.where(denom != 0, 1.0 - (mat @ probe) / np.where(denom != 0, denom, 1.0), np.nan)
        cos_dist = np.where(denom != 0, cos_dist, np.nan)
        if kind == "cosine":
            return cos_dist
        return weight * (1.0 - cos_dist) + (1.0 - weight) * (rating / scale)


def _partial_top_k(groups_bc, key: str, vector: str, rating: str | None, kind: str, k: int,
                   weight: float, scale: float):
    descending = kind == "hybrid"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groups_bc.value
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            vecs = batch.column(vector)
            lengths = pc.fill_null(pc.list_value_length(vecs), -1).to_numpy(zero_copy_only=False)
            ratings = None
            if rating is not None:
                ratings = pc.cast(batch.column(rating), pa.float64()).to_numpy(zero_copy_only=False)
            out_p, out_c, out_s = [], [], []
            for n, (pids, pmat) in groups.items():
                idx = np.nonzero(lengths == n)[0]
                if idx.size == 0:
                    continue
                sub = vecs.take(pa.array(idx))
                flat = pc.list_flatten(sub)
                has_null = flat.is_null().to_numpy(zero_copy_only=False).reshape(-1, n).any(axis=1)
                mat = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, n)
                ckeys = keys[idx]
                crat = ratings[idx] if ratings is not None else None
                if ratings is not None:
                    has_null |= np.isnan(crat)
                keep = ~has_null
                mat, ckeys = mat[keep], ckeys[keep]
                crat = crat[keep] if crat is not None else None
                if ckeys.size == 0:
                    continue
                for pid, pvec in zip(pids, pmat):
                    s = _scores(kind, mat, pvec, crat, weight, scale)
                    valid = ~np.isnan(s) if kind in ("cosine", "hybrid") else np.ones(s.shape, bool)
                    s_v, k_v = s[valid], ckeys[valid]
                    if s_v.size == 0:
                        continue
                    r = np.floor(s_v * 1e6 + 0.5)  # in millionths, halves up, as when the parts are merged
                    order = np.lexsort((k_v, -r if descending else r))[:k]
                    out_p.append(np.full(order.size, pid, dtype=np.int64))
                    out_c.append(k_v[order])
                    out_s.append(s_v[order])
            if out_p:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(out_p)), pa.array(np.concatenate(out_c).astype(np.int64)),
                     pa.array(np.concatenate(out_s))],
                    names=["probe_key", "corpus_key", "score"],
                )

    return run


def batch_top_k(corpus: DataFrame, key: str, vector: str, probes: DataFrame, probe_key: str,
                probe_vector_col: str, k: int, kind: str = "euclidean", rating: str | None = None,
                weight: float = 0.7, scale: float = 5.0) -> DataFrame:
    """Top-k corpus rows for every probe.

    Returns ``(probe_key, corpus_key, score, rank)``. ``kind`` is a distance
    ('euclidean', 'manhattan', 'cosine'; smallest first) or 'hybrid'
    (cosine similarity blended with ``rating``; largest first). The probes go
    to the executors as a broadcast variable, at most ``MAX_PROBES_PER_PASS``
    at a time; each such slice of a larger set scans the corpus again.
    """
    ship_package(corpus.sparkSession)
    probes = probes.where(F.col(probe_vector_col).isNotNull()).select(probe_key, probe_vector_col)
    cols = [key, vector] + ([rating] if rating else [])
    scan = corpus.select(*cols).where(F.col(vector).isNotNull())
    parts = []
    waiting = probes.toLocalIterator()
    while rows := list(islice(waiting, MAX_PROBES_PER_PASS)):
        groups = _probe_groups([(int(r[0]), list(r[1])) for r in rows])
        if not groups:
            continue
        groups_bc = corpus.sparkSession.sparkContext.broadcast(groups)
        parts.append(scan.mapInArrow(
            _partial_top_k(groups_bc, key, vector, rating, kind, k, weight, scale),
            "probe_key bigint, corpus_key bigint, score double",
        ))
    spark = corpus.sparkSession
    if not parts:
        return spark.createDataFrame([], "probe_key bigint, corpus_key bigint, score double, rank int")
    cand = parts[0]
    for p in parts[1:]:
        cand = cand.unionByName(p)
    order = V.rounded(F.col("score"))
    order = order.desc() if kind == "hybrid" else order.asc()
    w = Window.partitionBy("probe_key").orderBy(order, F.col("corpus_key").asc())
    return cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
