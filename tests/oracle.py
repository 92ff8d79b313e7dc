"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ["suppliers", "stock_items", "stock_item_changes", "warehouses", "stock_levels", "purchase_orders",
               "order_lines", "shipments", "shipment_reports", "supplier_reviews", "maintenance_logs",
               "user_questions", "portal_reviews", "order_status_changes"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(root, f"{t}.parquet")
        if not os.path.exists(path):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=_key)


def compare(spark_df, con, sql: str, places: int = 6) -> tuple[bool, str]:
    """Order-insensitive comparison with doubles rounded to ``places``."""
    cols = spark_df.columns
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    rel = con.sql(sql)
    want_cols = rel.columns
    want = normalized(rel.fetchall(), places)
    if [c.lower() for c in cols] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {cols} vs {want_cols}"
    if got == want:
        return True, ""
    gs, ws = set(got), set(want)
    return False, (f"{len(got)} vs {len(want)} rows; only spark: {sorted(gs - ws, key=_key)[:3]}; "
                   f"only duckdb: {sorted(ws - gs, key=_key)[:3]}")
