"""A total order with positions, computed without a single-partition window.

Rows are range-partitioned on the sort key and sorted within partitions; the
result is checkpointed so that the partitioning is fixed, partition sizes are
counted (one number per partition reaches the driver), and each row's position
is its partition's offset plus its index within the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chainlens.session import ship_package


def with_positions(df: DataFrame, order: list[Column], partitions: int | None = None,
                   out: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` (which must be a total order) with a 1-based ``out`` column."""
    spark = df.sparkSession
    ship_package(spark)
    # Without an explicit count, adaptive execution sizes the range partitions to the data.
    ranged = (df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order))
    ranged = ranged.sortWithinPartitions(*order)
    frozen = ranged.checkpoint(eager=True)
    sizes = {r[0]: r[1] for r in frozen.groupBy(F.spark_partition_id().alias("p")).count().collect()}
    offsets, acc = {}, 0
    for p in range(frozen.rdd.getNumPartitions()):
        offsets[p] = acc
        acc += sizes.get(p, 0)
    schema = StructType(list(frozen.schema.fields) + [StructField(out, LongType(), False)])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = offsets.get(TaskContext.get().partitionId(), 0)
        for b in batches:
            pos = np.arange(start + 1, start + 1 + b.num_rows, dtype=np.int64)
            start += b.num_rows
            yield pa.RecordBatch.from_arrays(list(b.columns) + [pa.array(pos)], names=b.schema.names + [out])

    return frozen.mapInArrow(number, schema)
