"""Table maintenance on Parquet: conform, append, update, upsert, de-duplicate.

Parquet files are immutable, so every operation returns a new DataFrame or
writes a new folder; inputs are never rewritten in place. Writes go through
Spark's commit protocol, so a failed job leaves no partial output and a rerun
produces the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from chainlens.sources.tables import TableSpec


def conform_reason(spec: TableSpec) -> Column:
    """Why a row breaks its declared schema (NULL key, overlong string), or NULL if it conforms."""
    reason = F.when(F.col(spec.key).isNull(), F.lit("null_key"))
    for col, n in spec.lengths.items():
        reason = reason.when(F.length(col) > n, F.lit(f"too_long:{col}"))
    return reason


def conform(df: DataFrame, spec: TableSpec, out_path: str) -> None:
    """Write valid and rejected rows of one table in a single pass.

    Rows land under ``conform_status=valid`` or ``conform_status=rejected``;
    rejected rows carry the table name and the reason, so no row is lost or
    written twice.
    """
    reason = conform_reason(spec)
    tagged = df.select(
        *spec.columns, F.lit(spec.name).alias("table_name"), reason.alias("reject_reason"),
        F.when(reason.isNull(), "valid").otherwise("rejected").alias("conform_status"))
    tagged.write.mode("overwrite").partitionBy("conform_status").parquet(out_path)


def append_new_keys(existing: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose key is not yet in ``existing`` (and not NULL); others are refused."""
    fresh = rows.where(F.col(key).isNotNull()).dropDuplicates([key])
    return fresh.join(existing.select(key), key, "left_anti")


def add_column(df: DataFrame, name: str, dtype: DataType | str) -> DataFrame:
    """``df`` with a new typed column that is NULL for every existing row."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def update_by_key(df: DataFrame, changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of rows whose key appears in ``changes``; NULL values are applied too."""
    ch = changes.select(key, *[F.col(c).alias(f"__new_{c}") for c in columns]).withColumn("__hit", F.lit(True))
    j = df.join(ch, key, "left")
    hit = F.col("__hit").isNotNull()
    return j.select(*[F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
                      for c in df.columns])


def latest_per_key(changes: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the change that is greatest on ``order``.

    A max over a struct is an ordinary partial-then-final aggregate, so a key
    with very many changes is pre-reduced on every partition.
    """
    best = changes.groupBy(key).agg(F.max(F.struct(*order, *values)).alias("__w"))
    return best.select(key, *[F.col(f"__w.{c}").alias(c) for c in order + values])


def upsert(base: DataFrame, winners: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Apply one winning change per key: update matching rows, insert new keys.

    Updated rows take every value in ``values`` from the change, NULLs included;
    other columns keep their old values. New keys get NULL in the other columns.
    """
    w = winners.select(key, *[F.col(c).alias(f"__new_{c}") for c in values]).withColumn("__hit", F.lit(True))
    b = base.withColumn("__old", F.lit(True))
    j = b.join(w, key, "full_outer")
    hit = F.col("__hit").isNotNull()
    cols = []
    for field in base.schema.fields:
        c = field.name
        if c == key:
            cols.append(F.col(key))
        elif c in values:
            cols.append(F.when(hit, F.col(f"__new_{c}")).otherwise(F.col(c)).cast(field.dataType).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def validity_intervals(changes: DataFrame, key: str, at: str, tie: str) -> DataFrame:
    """Each change with ``valid_from``/``valid_to`` and ``is_current`` within its key.

    Changes are ordered by ``at`` then ``tie``; late-arriving rows are placed by
    their timestamp, not by file order.
    """
    w = Window.partitionBy(key).orderBy(at, tie)
    return (changes.withColumn("valid_from", F.col(at)).withColumn("valid_to", F.lead(at).over(w))
            .withColumn("is_current", F.lead(F.lit(True)).over(w).isNull()))


def split_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Collapse exact repeated rows and tag keys whose remaining rows still differ.

    Returns the distinct rows with ``copies`` (how many input rows each stands
    for) and ``conflict`` (the key has more than one distinct row).
    """
    variants = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = variants.groupBy(key).agg(F.count(F.lit(1)).alias("__variants"))
    j = variants.join(per_key, key)
    return j.withColumn("conflict", F.col("__variants") > 1).drop("__variants")
