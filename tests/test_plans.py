"""Physical-plan properties the jobs rely on at scale."""

import re

import pytest

from chainlens.plans import rankings, reports, search_queries


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _exchange_inputs(text: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Exchange") or b.startswith("BroadcastExchange")]


RANKINGS = ["reliable_suppliers", "reliable_suppliers_with_items", "heavy_item_suppliers", "heavy_fast_suppliers",
            "supplier_delay_consistency", "warehouse_on_hand", "heavy_fast_warehouses", "medium_goods_reliability",
            "expedite_heavy_skus", "expedite_skus_per_warehouse", "lowest_stock_items"]


@pytest.mark.parametrize("name", RANKINGS)
def test_no_vector_crosses_a_shuffle(spark, data_dir, name):
    text = plan(getattr(rankings, name)(spark, f"{data_dir}/sf0.001"))
    for block in _exchange_inputs(text):
        assert "vector" not in block.split("Arguments")[0], block[:400]


@pytest.mark.parametrize("name", ["reliable_suppliers", "lowest_stock_items", "expedite_heavy_skus"])
def test_top_k_without_global_sort(spark, data_dir, name):
    text = plan(getattr(rankings, name)(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text


def test_single_probe_search_has_no_global_sort(spark, data_dir):
    text = plan(search_queries.nearest_shipment_report(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in text and "rangepartitioning" not in text


@pytest.mark.parametrize("df_fn", [
    lambda s, r: search_queries.nearest_reviews_per_supplier(s, r),
    lambda s, r: reports.top_items_per_month(s, r),
])
def test_group_limits_apply_before_the_shuffle(spark, data_dir, df_fn):
    text = plan(df_fn(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text


def test_rankings_do_not_join_items_to_reviews_row_by_row(spark, data_dir):
    text = plan(rankings.heavy_fast_suppliers(spark, f"{data_dir}/sf0.001"))
    # Both sides are aggregated per supplier before they meet.
    first_join = text.index("Join")
    assert text.count("HashAggregate") >= 4 and first_join > 0


def test_single_probe_search_scores_only_what_it_needs(spark, data_dir, monkeypatch):
    scans, frame = [], type(spark.range(1))
    run = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda df, *a, **k: scans.append(df) or run(df, *a, **k))
    search_queries.hybrid_review_search(spark, f"{data_dir}/sf0.001").collect()
    assert sorted(scans[0].columns) == ["rating", "review_id", "supply_review_vector"]
    assert "isnotnull(supply_review_vector" in plan(scans[0]) and "review_text" not in plan(scans[0])


@pytest.mark.parametrize("name,items", [("reliable_suppliers_with_items", 2), ("heavy_fast_suppliers", 3),
                                        ("supplier_delay_consistency", 2)])
def test_rankings_with_names_are_computed_once(spark, data_dir, name, items):
    text = plan(getattr(rankings, name)(spark, f"{data_dir}/sf0.001"))
    scans = re.findall(r"Location: [^\n]*?(\w+)\.parquet", text)
    # a scan for the ranking, one for labels where they are scored, and one for item names
    assert [scans.count(t) for t in ("suppliers", "supplier_reviews", "stock_items")] == [1, 2, items]
