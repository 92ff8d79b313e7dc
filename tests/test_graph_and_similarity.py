import itertools

import numpy as np

from chainlens.operators.clustering import kmeans
from chainlens.operators.graph import (EdgeTable, PropertyGraph, VertexTable, co_occurrence,
                                       connected_components, edges_from, key_set)


def test_seed_graph_counts(spark):
    items = spark.createDataFrame([(i, f"item {i}") for i in range(1001, 1011)], "item_id bigint, item_name string")
    orders = spark.createDataFrame([(2005,), (2006,)], "order_id bigint")
    lines = spark.createDataFrame([(3006, 2005, 1006), (3007, 2006, 1007), (3008, None, 1008), (3009, 2005, 9999)],
                                  "order_item_id bigint, order_id bigint, item_id bigint")
    logs = spark.createDataFrame([(i, 1000 + i) for i in range(1, 11)], "log_id bigint, item_id bigint")
    g = PropertyGraph()
    g.add_vertices(VertexTable("items", items, "item_id", ("item_name",)))
    g.add_vertices(VertexTable("orders", orders, "order_id"))
    g.add_vertices(VertexTable("order_items", lines.select("order_item_id"), "order_item_id"))
    g.add_vertices(VertexTable("maintenance_logs", logs, "log_id"))
    ik = key_set(items, "item_id")
    g.add_edges(EdgeTable("oc", edges_from(lines, "order_id", "item_id", key_set(orders, "order_id"), ik), "orders",
                          "order_id", "items", "item_id"))
    g.add_edges(EdgeTable("oic", edges_from(lines, "order_item_id", "item_id", None, ik),
                          "order_items", "order_item_id", "items", "item_id"))
    g.add_edges(EdgeTable("ml", edges_from(logs, "log_id", "item_id", None, ik),
                          "maintenance_logs", "log_id", "items", "item_id"))
    counts = {r.dst_key: r["count"] for r in g.edge_frame().groupBy("dst_key").count().collect()}
    assert counts == {1001: 1, 1002: 1, 1003: 1, 1004: 1, 1005: 1, 1006: 3, 1007: 3, 1008: 2, 1009: 1, 1010: 1}
    m = g.match(edge_labels=["oc"], dst_properties=["item_name", "missing"]).collect()
    assert {(r.src_key, r.dst_key, r.dst_item_name, r.dst_missing) for r in m} == {
        (2005, 1006, "item 1006", None), (2006, 1007, "item 1007", None)}
    deg = {(r.label, r.vertex_key): (r.out_degree, r.in_degree) for r in g.degrees().collect()}
    assert deg[("items", 1006)] == (0, 3) and deg[("orders", 2005)] == (1, 0)
    assert deg[("order_items", 3009)] == (0, 0)


def test_co_occurrence_matches_brute_force_with_chunked_groups(spark):
    rng = np.random.default_rng(3)
    rows = [(int(o), int(i)) for o in range(40) for i in rng.choice(30, size=rng.integers(1, 12), replace=False)]
    rows += [(99, i) for i in range(25)] + [(5, 3), (None, 4), (7, None)]
    df = spark.createDataFrame(rows, "o bigint, i bigint")
    got = {(r.i_a, r.i_b): r.together for r in co_occurrence(df, "o", "i", chunk=4).collect()}
    groups = {}
    for o, i in set(rows):
        if o is not None and i is not None:
            groups.setdefault(o, set()).add(i)
    want = {}
    for items in groups.values():
        for a, b in itertools.combinations(sorted(items), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_long_chain_is_one_component(spark):
    df = spark.createDataFrame([(o, o + i) for o in range(300) for i in (0, 1)], "o bigint, i bigint")
    assert {tuple(r) for r in connected_components(df, df, "o", "i").collect()} == {(i, 0) for i in range(301)}


def test_connected_components_match_union_find(spark):
    rows = [(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (3, 21), (4, 30), (5, 12), (5, 40), (6, None), (None, 50)]
    df = spark.createDataFrame(rows, "o bigint, i bigint")
    got = {r.i: r.component_id for r in connected_components(df, df, "o", "i").collect()}
    assert got == {10: 10, 11: 10, 12: 10, 40: 10, 20: 20, 21: 20, 30: 30, 50: 50}


def _made_up_vectors(n=300, dim=16, seed=5):
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((n, dim))
    base[10] = base[3] * 2.0                  # same direction, other length
    base[11] = base[4] + 0.01 * rng.standard_normal(dim)
    base[12] = base[11]
    base[13] = 0.0
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(base)]
    rows += [(1000, None), (1001, [1.0, 2.0])]
    return rows


def _brute_pairs(rows, thr):
    out = set()
    for (a, va), (b, vb) in itertools.combinations(rows, 2):
        if va is None or vb is None or len(va) != len(vb):
            continue
        x, y = np.array(va, dtype=np.float32).astype(float), np.array(vb, dtype=np.float32).astype(float)
        den = np.linalg.norm(x) * np.linalg.norm(y)
        if den and 1 - x.dot(y) / den <= thr:
            out.add((min(a, b), max(a, b)))
    return out


def _lloyd(points, init, rounds=100):
    c = np.array(init, dtype=float)
    lab = None
    for _ in range(rounds):
        d = ((points[:, None, :] - c[None]) ** 2).sum(axis=2)
        new = np.argmin(d, axis=1)
        if lab is not None and np.array_equal(new, lab):
            break
        lab = new
        for j in range(len(c)):
            if (lab == j).any():
                c[j] = points[lab == j].mean(axis=0)
    return lab


def test_kmeans_matches_plain_lloyd(spark):
    rng = np.random.default_rng(9)
    pts = np.vstack([rng.normal(m, 0.3, size=(40, 4)) for m in (0.0, 2.0, 5.0)])
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "k bigint, v array<double>")
    init = pts[[0, 1, 2]]
    got = {r.k: r.cluster for r in kmeans(df.repartition(3), "k", "v", init).collect()}
    want = _lloyd(pts, init)
    assert [got[i] for i in range(len(pts))] == list(want)


def test_clusters_at_the_round_limit_are_the_last_assignment(spark):
    from chainlens.operators.clustering import kmeans

    points = [0.0, 1.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(i, [p]) for i, p in enumerate(points)], "k bigint, v array<double>")
    for rounds in (1, 2, 3, 50):
        centres = np.array([0.0, 1.0])
        for _ in range(rounds):
            label = np.abs(np.array(points)[:, None] - centres).argmin(axis=1)
            centres = np.array([np.array(points)[label == c].mean() for c in (0, 1)])
        got = {r.k: r.cluster for r in kmeans(df, "k", "v", np.array([[0.0], [1.0]]), rounds).collect()}
        assert got == dict(enumerate(label.tolist())), rounds


def test_order_line_vertices_carry_agreed_properties(spark, data_dir):
    from chainlens.plans.graph_queries import ORDER_ITEM_CONTAINS_ITEM, supply_graph

    graph = supply_graph(spark, f"{data_dir}/sf0.001", [ORDER_ITEM_CONTAINS_ITEM])
    row = graph.match(src_properties=["quantity_ordered", "price_per_unit"]).where("src_quantity_ordered is not null").first()
    line = spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet").where(f"order_item_id = {row.src_key}").first()
    assert (line.quantity_ordered, line.price_per_unit) == (row.src_quantity_ordered, row.src_price_per_unit)
