"""Declared schemas of the supply-chain tables and a reader that applies them.

Every table is stored as ``<root>/<name>.parquet``. The first column of each
table is its key. String columns with a declared maximum length carry it in
``TableSpec.lengths``; the rest are unbounded text.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DateType, DecimalType, FloatType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)


_TYPES = {
    "bigint": LongType(), "string": StringType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(),
    "decimal(10,2)": DecimalType(10, 2), "decimal(20,4)": DecimalType(20, 4), "decimal(2,1)": DecimalType(2, 1),
    "array<float>": ArrayType(FloatType()),
}


@dataclass(frozen=True)
class TableSpec:
    """A table: its name, its columns as (name, type name) pairs, and declared string lengths."""

    name: str
    fields: tuple[tuple[str, str], ...]
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType([StructField(n, _TYPES[t], True) for n, t in self.fields])

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def key(self) -> str:
        return self.fields[0][0]


def _cols(spec: str) -> tuple[tuple[str, str], ...]:
    """'a bigint, b decimal(10,2)' as ((a, bigint), (b, decimal(10,2)))."""
    out = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, typ = part.strip().split(" ", 1)
        out.append((name, typ.strip()))
    return tuple(out)


# Declared column types and maximum string lengths (in characters) of the tables.
TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in [
        TableSpec("suppliers", _cols(
            "supplier_id bigint, supplier_name string, contact_name string, contact_phone string, "
            "contact_email string, address string, contract_start_date timestamp_ntz, "
            "contract_end_date timestamp_ntz"),
            {"supplier_name": 100, "contact_name": 100, "contact_phone": 20, "contact_email": 100, "address": 255}),
        TableSpec("stock_items", _cols(
            "item_id bigint, item_name string, item_type string, unit_price decimal(10,2), "
            "quantity_in_stock bigint, supplier_id bigint, weight_category string"),
            {"item_name": 100, "item_type": 50}),
        TableSpec("stock_item_changes", _cols(
            "change_id bigint, item_id bigint, changed_at timestamp_ntz, item_name string, "
            "unit_price decimal(10,2), quantity_in_stock bigint, weight_category string"),
            {"item_name": 100}),
        TableSpec("warehouses", _cols(
            "warehouse_id bigint, location string, capacity decimal(20,4), manager_name string, supplier_id bigint"),
            {"location": 100, "manager_name": 100}),
        TableSpec("stock_levels", _cols(
            "stock_level_id bigint, item_id bigint, warehouse_id bigint, quantity_in_stock decimal(20,4)")),
        TableSpec("purchase_orders", _cols(
            "order_id bigint, order_date date, expected_delivery date, actual_delivery string, "
            "supplier_id bigint, status string"),
            {"actual_delivery": 50, "status": 20}),
        TableSpec("order_lines", _cols(
            "order_item_id bigint, order_id bigint, item_id bigint, quantity_ordered decimal(20,4), "
            "price_per_unit decimal(10,2)")),
        TableSpec("shipments", _cols(
            "shipment_id bigint, shipment_date date, warehouse_id bigint, destination string, shipment_status string"),
            {"destination": 100, "shipment_status": 50}),
        TableSpec("shipment_reports", _cols(
            "report_id bigint, shipment_id bigint, report_text string, report_date timestamp_ntz, "
            "submitted_by string, report_text_vector array<float>"),
            {"submitted_by": 100}),
        TableSpec("supplier_reviews", _cols(
            "review_id bigint, supplier_id bigint, review_text string, rating decimal(2,1), "
            "review_date timestamp_ntz, submitted_by string, transit_delay_category string, "
            "supply_review_vector array<float>"),
            {"submitted_by": 100}),
        TableSpec("maintenance_logs", _cols(
            "log_id bigint, item_id bigint, maintenance_date date, log_text string, technician_id bigint, "
            "next_service_date date, log_text_vector array<float>")),
        TableSpec("user_questions", _cols(
            "question_id bigint, question_text string, question_vector array<float>"),
            {"question_text": 500}),
    ]
}

# Declared references: (child table, child column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("stock_items", "supplier_id", "suppliers", "supplier_id"),
    ("warehouses", "supplier_id", "suppliers", "supplier_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("supplier_reviews", "supplier_id", "suppliers", "supplier_id"),
    ("stock_item_changes", "item_id", "stock_items", "item_id"),
    ("stock_levels", "item_id", "stock_items", "item_id"),
    ("order_lines", "item_id", "stock_items", "item_id"),
    ("maintenance_logs", "item_id", "stock_items", "item_id"),
    ("stock_levels", "warehouse_id", "warehouses", "warehouse_id"),
    ("shipments", "warehouse_id", "warehouses", "warehouse_id"),
    ("order_lines", "order_id", "purchase_orders", "order_id"),
    ("shipment_reports", "shipment_id", "shipments", "shipment_id"),
]


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Passing the schema skips footer-based inference (costly over many files)
    and fixes the types the jobs rely on; Catalyst still prunes columns and
    pushes filters into the Parquet scan.
    """
    spec = TABLES.get(name)
    reader = spark.read
    if spec is not None:
        reader = reader.schema(spec.schema)
    return reader.parquet(table_path(root, name))
