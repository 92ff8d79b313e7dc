"""Rankings on small made-up tables that sit exactly on their thresholds."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from chainlens.plans import rankings
from chainlens.sources.tables import TABLES
from oracle import compare, duck

# Made-up suppliers, items, reviews and warehouses for the test.
SUPPLIERS = [(1, "Alpha", "Ann"), (2, "Alpha", "Bo"), (3, "Gamma", "Cy"), (4, "Delta", "Di"), (5, "Eps", "Ed")]
ITEMS = [(10, "bolt", 100, 1, "heavy"), (11, "nut", 100, 1, "Light"), (12, "bolt", 150, 2, "medium"),
         (13, None, 90, 2, " heavy "), (14, "washer", 101, 3, None), (15, "gear", 200, 4, "heavy"),
         (16, "gear", None, None, "light")]
REVIEWS = [(100, 1, Decimal("4.0"), "low delay"), (101, 1, Decimal("4.0"), "High Delay"),
           (102, 2, Decimal("4.5"), "low delay"), (103, 2, Decimal("3.5"), None), (104, 3, None, "medium delay"),
           (105, 3, Decimal("5.0"), "no delay"), (106, 5, Decimal("5.0"), "low delay"), (107, None, Decimal("5.0"), "x")]
WAREHOUSES = [(1000, 1), (1001, 2), (1002, 2), (1003, 5), (1004, None)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("made-up-tables"))
    t = dt.datetime(2024, 1, 1)
    rows = {
        "suppliers": [(k, n, c, None, None, None, t, None) for k, n, c in SUPPLIERS],
        "stock_items": [(k, n, "type", Decimal("1.00"), q, s, w) for k, n, q, s, w in ITEMS],
        "supplier_reviews": [(k, s, "made-up review", r, t, "x", d, None) for k, s, r, d in REVIEWS],
        "warehouses": [(k, "loc", Decimal("10.0000"), "m", s) for k, s in WAREHOUSES],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLES[name].schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


QUERIES = ["reliable_suppliers", "reliable_suppliers_with_items", "heavy_item_suppliers", "light_item_suppliers",
           "heavy_fast_suppliers", "supplier_delay_consistency", "warehouse_on_hand", "heavy_fast_warehouses",
           "medium_goods_reliability", "medium_goods_reliability_filtered", "expedite_heavy_skus",
           "expedite_skus_per_warehouse"]


@pytest.mark.parametrize("name", QUERIES)
def test_rankings_match_plain_join_sql(spark, root, name):
    con = duck(root)
    ok, msg = compare(getattr(rankings, name)(spark, root), con, getattr(rankings, name.upper() + "_SQL"))
    assert ok, msg


def test_thresholds_are_exact(spark, root):
    got = {r.supplier_id for r in rankings.reliable_suppliers(spark, root).collect()}
    # Supplier 1: mean stock exactly 100, not above it (out); supplier 2: mean stock 120 and mean rating
    # exactly 4.0 (in); supplier 3: mean 5.0 over its one rated review (in); 4 has no review, 5 no item (out).
    assert got == {2, 3}
