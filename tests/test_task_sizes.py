from chainlens.operators.broadcast import join_by_key
from chainlens.operators.distinct import distinct_rows
from chainlens.operators.graph import EdgeTable, PropertyGraph, VertexTable, edges_from, key_set
from chainlens.plans.reports import distinct_order_lines
from chainlens.sources.tables import TABLES


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_rows_deals_rows_before_it_drops_any(spark):
    df = spark.createDataFrame([(i % 70, None if i % 7 == 0 else "x") for i in range(1000)], "a int, b string").coalesce(1)
    got = distinct_rows(df, 100)
    assert got.rdd.getNumPartitions() == 11
    assert sorted(got.collect(), key=str) == sorted(df.distinct().collect(), key=str)


def test_edges_are_dealt_before_repeated_ones_are_dropped(spark):
    lines = spark.createDataFrame([(1, 5), (1, 5), (2, 6), (3, None), (None, 5), (4, 9)], "o long, i long")
    edges = edges_from(lines, "o", "i", None, key_set(spark.createDataFrame([(5,), (6,)], "i long"), "i"))
    assert "RepartitionByExpression" in _plan(edges)
    assert sorted((e.o, e.i) for e in edges.collect()) == [(1, 5), (2, 6)]


def test_order_lines_are_dealt_before_repeated_ones_are_dropped(spark, scratch):
    lines = spark.createDataFrame([(1, 1, 5, None, None), (1, 1, 5, None, None), (2, None, 5, None, None)], TABLES["order_lines"].schema)
    lines.write.parquet(f"{scratch}/order_lines.parquet")
    found = distinct_order_lines(spark, scratch)
    assert "RepartitionByExpression" in _plan(found)
    assert sorted(r.order_item_id for r in found.collect()) == [1, 2]


def test_a_large_side_is_dealt_and_rows_pass_by_it(spark):
    rows = spark.createDataFrame([(k % 3, k) for k in range(30)] + [(None, 99), (8, 98)], "k long, v long")
    side = spark.createDataFrame([(0, "a"), (1, "b"), (5, "c")], "k long, name string")
    for how in ("inner", "left"):
        dealt = join_by_key(rows, side, "k", how, max_rows=1, held_rows=1)
        plan = dealt._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "BuildRight" in plan
        assert sorted(dealt.collect(), key=str) == sorted(join_by_key(rows, side, "k", how).collect(), key=str)


def test_more_than_a_few_vertices_are_not_sent_to_every_task(spark):
    items = spark.range(200_001).select("id", "id").toDF("item_id", "name")
    lines = spark.range(10).selectExpr("id line_id", "id % 2 item_id")
    graph = PropertyGraph()
    graph.add_vertices(VertexTable("items", items, "item_id", ("name",)))
    graph.add_vertices(VertexTable("lines", lines, "line_id"))
    graph.add_edges(EdgeTable("of", edges_from(lines, "line_id", "item_id", None, key_set(items, "item_id")), "lines", "line_id", "items", "item_id"))
    found = graph.match(dst_properties=["name"])
    assert "strategy=broadcast" not in _plan(found)
    assert sorted((r.src_key, r.dst_name) for r in found.collect()) == [(i, i % 2) for i in range(10)]
    assert sorted(map(tuple, graph.in_degrees().collect())) == [("items", 0, 5), ("items", 1, 5)]
