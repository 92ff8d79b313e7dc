"""The supply-chain property graph and the queries over it.

Vertices: suppliers, items (stock_items), orders (purchase_orders), order_items
(distinct order line ids) and maintenance_logs. Edges, derived from foreign
keys: order_contains_item (order -> item), order_item_contains_item
(order line -> item) and maintenance_log_for_item (log -> item). Every edge
ends at an item.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainlens.operators.distinct import tasks_for
from chainlens.operators.graph import (EdgeTable, PropertyGraph, VertexTable, co_occurrence,
                                       connected_components, edges_from, key_set)
from chainlens.session import work_dir
from chainlens.sources import read_table

ORDER_CONTAINS_ITEM = "order_contains_item"
ORDER_ITEM_CONTAINS_ITEM = "order_item_contains_item"
MAINTENANCE_LOG_FOR_ITEM = "maintenance_log_for_item"


EDGE_LABELS = (ORDER_CONTAINS_ITEM, ORDER_ITEM_CONTAINS_ITEM, MAINTENANCE_LOG_FOR_ITEM)


def _order_item_vertices(lines: DataFrame) -> DataFrame:
    """One row for each order line id; a property on which its rows disagree is NULL."""
    def common(c: str) -> Column:
        agreed = (F.count(c) == F.count(F.lit(1))) & (F.min(c) == F.max(c))
        return F.when(agreed, F.min(c)).alias(c)

    lines = lines.where(F.col("order_item_id").isNotNull())
    return lines.repartition(tasks_for(lines), "order_item_id").groupBy("order_item_id").agg(
        *(common(c) for c in lines.columns if c != "order_item_id"))


def supply_graph(spark: SparkSession, root: str, edge_labels: Sequence[str] = EDGE_LABELS) -> PropertyGraph:
    """The property graph over the stored tables, with the chosen edges derived from foreign keys."""
    items = read_table(spark, root, "stock_items")
    orders = read_table(spark, root, "purchase_orders")
    lines = read_table(spark, root, "order_lines")
    logs = read_table(spark, root, "maintenance_logs")
    suppliers = read_table(spark, root, "suppliers")
    item_keys = key_set(items, "item_id") if edge_labels else None
    g = PropertyGraph()
    g.add_vertices(VertexTable("suppliers", suppliers, "supplier_id",
                               ("supplier_name", "contact_name", "contact_phone", "contact_email", "address",
                                "contract_start_date", "contract_end_date")))
    g.add_vertices(VertexTable("items", items, "item_id",
                               ("item_name", "item_type", "unit_price", "quantity_in_stock", "supplier_id")))
    g.add_vertices(VertexTable("orders", orders, "order_id", tuple(orders.columns[1:])))
    g.add_vertices(VertexTable("order_items", _order_item_vertices(lines), "order_item_id",
                               tuple(c for c in lines.columns if c != "order_item_id")))
    g.add_vertices(VertexTable("maintenance_logs", logs, "log_id",
                               ("item_id", "maintenance_date", "log_text", "technician_id", "next_service_date")))
    if ORDER_CONTAINS_ITEM in edge_labels:
        pairs = edges_from(lines, "order_id", "item_id", key_set(orders, "order_id"), item_keys)
        g.add_edges(EdgeTable(ORDER_CONTAINS_ITEM, pairs, "orders", "order_id", "items", "item_id"))
    if ORDER_ITEM_CONTAINS_ITEM in edge_labels:
        pairs = edges_from(lines, "order_item_id", "item_id", None, item_keys)
        g.add_edges(EdgeTable(ORDER_ITEM_CONTAINS_ITEM, pairs, "order_items", "order_item_id", "items", "item_id"))
    if MAINTENANCE_LOG_FOR_ITEM in edge_labels:
        pairs = edges_from(logs, "log_id", "item_id", None, item_keys)
        g.add_edges(EdgeTable(MAINTENANCE_LOG_FOR_ITEM, pairs, "maintenance_logs", "log_id", "items", "item_id"))
    return g


def graph_edge_tables_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write one edge table per label (``out_dir/edge_label=<label>``) and return all edges."""
    edges = supply_graph(spark, root).edge_frame().select("edge_label", "src_key", "dst_key")
    edges.write.mode("overwrite").partitionBy("edge_label").parquet(out_dir)
    return spark.read.parquet(out_dir).select("edge_label", "src_key", "dst_key")


def graph_edge_tables(spark: SparkSession, root: str) -> DataFrame:
    """The three edge tables of the graph, derived from foreign keys; dangling pairs left out."""
    return graph_edge_tables_to(spark, root, work_dir(spark, "graph_edge_tables"))


def graph_vertex_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex with its label and in- and out-degree."""
    return supply_graph(spark, root).degrees()


def graph_match_item_edges(spark: SparkSession, root: str) -> DataFrame:
    """Bindings of (any vertex)-[any edge]->(item) with the item's name."""
    m = supply_graph(spark, root).match(dst_label="items", dst_properties=["item_name"])
    return m.select("edge_label", "src_label", "src_key", F.col("dst_key").alias("item_id"),
                    F.col("dst_item_name").alias("item_name"))


def _incoming_top(graph: PropertyGraph, k: int) -> DataFrame:
    counts = graph.in_degrees().select(F.col("vertex_key").alias("item_id"), F.col("in_degree").alias("num_maintenance_logs"))
    return counts.orderBy(F.col("num_maintenance_logs").desc(), F.col("item_id").asc()).limit(k)


def item_edge_counts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Incoming edges of every label per item; the ten items with most.

    The column keeps its historical name although it counts all edge labels.
    """
    return _incoming_top(supply_graph(spark, root), k)


def maintenance_logs_per_item(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten items with the most maintenance logs, counting log-to-item edges only."""
    return _incoming_top(supply_graph(spark, root, [MAINTENANCE_LOG_FOR_ITEM]), k)


def co_ordered_items(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Two-hop pattern item <- order -> item: the item pairs bought together in the most orders."""
    lines = read_table(spark, root, "order_lines")
    pairs = co_occurrence(lines, "order_id", "item_id")
    return pairs.select(F.col("item_id_a").alias("item_a"), F.col("item_id_b").alias("item_b"),
                        F.col("together").alias("orders_together")).orderBy(
        F.col("orders_together").desc(), F.col("item_a"), F.col("item_b")).limit(k)


def order_item_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of items linked by shared orders; id = smallest item in the component."""
    lines = read_table(spark, root, "order_lines")
    ckpt = spark.sparkContext.getCheckpointDir()
    if not ckpt:
        spark.sparkContext.setCheckpointDir(os.path.join(work_dir(spark, "checkpoints"), "c"))
    return connected_components(lines, lines, "order_id", "item_id")


# ---------------------------------------------------------------------------
# The same graph queries stated in DuckDB SQL (test oracles)
# ---------------------------------------------------------------------------

_EDGES = """
SELECT DISTINCT 'order_contains_item' AS edge_label, 'orders' AS src_label, l.order_id AS src_key, l.item_id AS dst_key
FROM order_lines l WHERE l.order_id IN (SELECT order_id FROM purchase_orders)
  AND l.item_id IN (SELECT item_id FROM stock_items)
UNION ALL
SELECT DISTINCT 'order_item_contains_item', 'order_items', l.order_item_id, l.item_id
FROM order_lines l WHERE l.item_id IN (SELECT item_id FROM stock_items)
UNION ALL
SELECT DISTINCT 'maintenance_log_for_item', 'maintenance_logs', m.log_id, m.item_id
FROM maintenance_logs m WHERE m.item_id IN (SELECT item_id FROM stock_items)"""

GRAPH_EDGE_TABLES_SQL = f"SELECT edge_label, src_key, dst_key FROM ({_EDGES})"

GRAPH_MATCH_ITEM_EDGES_SQL = f"""
SELECT e.edge_label, e.src_label, e.src_key, e.dst_key AS item_id, i.item_name
FROM ({_EDGES}) e JOIN stock_items i ON i.item_id = e.dst_key"""

GRAPH_VERTEX_DEGREES_SQL = f"""
WITH v AS (SELECT 'suppliers' AS label, supplier_id AS vertex_key FROM suppliers
           UNION ALL SELECT 'items', item_id FROM stock_items
           UNION ALL SELECT 'orders', order_id FROM purchase_orders
           UNION ALL SELECT DISTINCT 'order_items', order_item_id FROM order_lines
           UNION ALL SELECT 'maintenance_logs', log_id FROM maintenance_logs),
e AS ({_EDGES})
SELECT v.label, v.vertex_key,
       (SELECT count(*) FROM e WHERE e.src_label = v.label AND e.src_key = v.vertex_key) AS out_degree,
       (SELECT count(*) FROM e WHERE v.label = 'items' AND e.dst_key = v.vertex_key) AS in_degree
FROM v"""

ITEM_EDGE_COUNTS_SQL = f"""
SELECT dst_key AS item_id, count(*) AS num_maintenance_logs FROM ({_EDGES})
GROUP BY dst_key ORDER BY num_maintenance_logs DESC, item_id LIMIT 10"""

MAINTENANCE_LOGS_PER_ITEM_SQL = """
SELECT item_id, count(*) AS num_maintenance_logs FROM maintenance_logs
WHERE item_id IN (SELECT item_id FROM stock_items) GROUP BY item_id ORDER BY num_maintenance_logs DESC, item_id LIMIT 10"""

CO_ORDERED_ITEMS_SQL = """
WITH p AS (SELECT DISTINCT order_id, item_id FROM order_lines WHERE order_id IS NOT NULL AND item_id IS NOT NULL)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS orders_together
FROM p a JOIN p b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY 1, 2 ORDER BY orders_together DESC, item_a, item_b LIMIT 100"""


#: Columns of the vertex tables after label and vertex_key: the vertices' keys and properties.
VERTEX_COLUMNS = """supplier_id bigint, item_id bigint, order_id bigint, order_item_id bigint, log_id bigint,
supplier_name string, contact_name string, contact_phone string, contact_email string,
contract_start_date timestamp_ntz, contract_end_date timestamp_ntz, item_name string, item_type string,
unit_price decimal(10,2), quantity_in_stock bigint, order_date date, expected_delivery date, actual_delivery string,
status string, quantity_ordered decimal(20,4), price_per_unit decimal(10,2), maintenance_date date, log_text string,
technician_id bigint, next_service_date date"""


def graph_vertex_tables_to(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write one vertex table per label (``out_dir/<label>``) with the label's own properties; return all vertices."""
    wanted = StructType.fromDDL(VERTEX_COLUMNS).fields
    parts = []
    for v in supply_graph(spark, root, ()).vertices.values():
        own = [f.name for f in wanted if f.name in v.df.columns]
        v.df.select(F.col(v.key).alias("vertex_key"), *own).write.parquet(f"{out_dir}/{v.label}")
        stored = spark.read.parquet(f"{out_dir}/{v.label}")
        parts.append(stored.select(F.lit(v.label).alias("label"), "vertex_key", *(
            (F.col(f.name) if f.name in own else F.lit(None)).cast(f.dataType).alias(f.name) for f in wanted)))
    return reduce(DataFrame.unionByName, parts)


def graph_vertex_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex of the supply graph with its properties, NULL where its label has no such property."""
    return graph_vertex_tables_to(spark, root, work_dir(spark, "graph_vertex_tables"))


def _common_sql(c: str) -> str:
    return f"CASE WHEN count({c}) = count(*) AND min({c}) = max({c}) THEN min({c}) END AS {c}"


GRAPH_VERTEX_TABLES_SQL = f"""
WITH v AS (
SELECT 'suppliers' AS label, supplier_id AS vertex_key, * FROM suppliers
UNION ALL BY NAME SELECT 'items' AS label, item_id AS vertex_key, * FROM stock_items
UNION ALL BY NAME SELECT 'orders' AS label, order_id AS vertex_key, * FROM purchase_orders
UNION ALL BY NAME SELECT 'order_items' AS label, order_item_id AS vertex_key, order_item_id,
    {', '.join(_common_sql(c) for c in ('order_id', 'item_id', 'quantity_ordered', 'price_per_unit'))}
    FROM order_lines GROUP BY order_item_id
UNION ALL BY NAME SELECT 'maintenance_logs' AS label, log_id AS vertex_key, * FROM maintenance_logs)
SELECT label, vertex_key, {', '.join(part.split()[0] for part in VERTEX_COLUMNS.replace('(10,2)', '').replace('(20,4)', '').split(','))} FROM v"""
