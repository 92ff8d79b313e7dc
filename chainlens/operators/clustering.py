"""k-means clustering of vector columns (Lloyd's algorithm) with given initial centres.

Each round ships the k centres to every task, assigns points with NumPy and
returns one partial sum and count per cluster per partition. These are added up
on the executors, in the order of the partitions so that equal points give equal
sums, and k rows reach the driver. Points are persisted between rounds.
Assignments stop changing exactly when the centres stop moving (equal
assignments give equal means), which is the stopping test.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.session import ship_package


def _assign(mat: np.ndarray, centres: np.ndarray) -> np.ndarray:
    d = ((mat[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return np.argmin(d, axis=1)  # first minimum: ties go to the lower cluster number


def _partials(vector: str, centres: np.ndarray, dim: int):
    k = len(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k, dim))
        counts = np.zeros(k, dtype=np.int64)
        for b in batches:
            mat = pc.list_flatten(b.column(vector)).to_numpy(zero_copy_only=False).astype(np.float64)
            mat = mat.reshape(-1, dim)
            if len(mat) == 0:
                continue
            lab = _assign(mat, centres)
            np.add.at(sums, lab, mat)
            counts += np.bincount(lab, minlength=k)
        part = np.full(k, TaskContext.get().partitionId(), dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(k, dtype=np.int32)), pa.array(part), pa.array(counts),
             pa.array(list(sums), type=pa.list_(pa.float64()))], names=["cluster", "part", "n", "s"])
    return run


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up the partial sums and counts of each cluster, row by row."""
    sums, counts = {}, {}
    for b in batches:
        for cluster, n, s in zip(b.column("cluster").to_pylist(), b.column("n").to_pylist(), b.column("s")):
            sums[cluster] = sums.get(cluster, 0.0) + s.values.to_numpy()
            counts[cluster] = counts.get(cluster, 0) + n
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array(list(counts.values()), pa.int64()),
         pa.array(list(sums.values()), type=pa.list_(pa.float64()))], names=["cluster", "n", "s"])


def _labels(key: str, vector: str, centres: np.ndarray, dim: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            mat = pc.list_flatten(b.column(vector)).to_numpy(zero_copy_only=False).astype(np.float64)
            mat = mat.reshape(-1, dim)
            lab = _assign(mat, centres) if len(mat) else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([b.column(key), pa.array(lab.astype(np.int32))],
                                             names=[key, "cluster"])
    return run


def kmeans(points: DataFrame, key: str, vector: str, initial: np.ndarray, max_rounds: int = 100) -> DataFrame:
    """Cluster of every point (``key``, ``cluster``) after Lloyd's iterations from ``initial``.

    Assigning all points is a round; after ``max_rounds`` the last assignment stands.
    ``points`` must hold non-NULL vectors of one length, as ``array<double>``.
    A centre left without points keeps its position.
    """
    ship_package(points.sparkSession)
    centres = np.array(initial, dtype=np.float64)
    dim = centres.shape[1]
    pts = points.select(key, vector).persist()
    for _ in range(max_rounds - 1):
        partial = pts.select(vector).mapInArrow(_partials(vector, centres, dim),
                                                "cluster int, part int, n bigint, s array<double>")
        rows = partial.repartition(len(centres), "cluster").sortWithinPartitions("cluster", "part").mapInArrow(
            _totals, "cluster int, n bigint, s array<double>").collect()
        sums = np.zeros_like(centres)
        counts = np.zeros(len(centres), dtype=np.int64)
        for r in rows:
            sums[r["cluster"]] = r["s"]
            counts[r["cluster"]] = r["n"]
        moved = centres.copy()
        nz = counts > 0
        moved[nz] = sums[nz] / counts[nz][:, None]
        if np.array_equal(moved, centres):
            break
        centres = moved
    out = pts.mapInArrow(_labels(key, vector, centres, dim), f"{key} bigint, cluster int")
    return out


def first_distinct_vectors(points: DataFrame, key: str, vector: str, k: int) -> np.ndarray:
    """The first ``k`` distinct vectors in key order (each vector placed at its lowest key)."""
    firsts = points.groupBy(vector).agg(F.min(key).alias("__first"))
    rows = firsts.orderBy("__first").limit(k).collect()
    return np.array([r[vector] for r in rows], dtype=np.float64)
