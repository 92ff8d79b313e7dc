"""A property graph viewed over ordinary tables.

Vertices and edges stay in their DataFrames; a ``PropertyGraph`` only records
which table plays which role. Identity is ``(label, key)``: equal numbers under
two labels are different vertices. Pattern matching is compiled to joins, one
per edge label, and the results are unioned.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.operators.broadcast import join_by_key
from chainlens.operators.distinct import distinct_rows, tasks_for


@dataclass(frozen=True)
class VertexTable:
    label: str
    df: DataFrame
    key: str
    properties: tuple[str, ...] = ()


@dataclass(frozen=True)
class EdgeTable:
    """Directed edges: one row per edge with a source key and a destination key."""

    label: str
    df: DataFrame
    src_label: str
    src_key: str
    dst_label: str
    dst_key: str
    properties: tuple[str, ...] = ()


def key_set(keys: DataFrame, name: str) -> DataFrame:
    """Distinct non-NULL keys under column ``name``."""
    return distinct_rows(keys.select(F.col(keys.columns[0]).alias(name))).where(F.col(name).isNotNull())


def edges_from(pairs: DataFrame, src: str, dst: str, src_keys: DataFrame | None, dst_keys: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs whose two ends are non-NULL keys of their vertex tables.

    ``src_keys`` / ``dst_keys`` come from ``key_set``; ``src_keys`` is None when
    the pairs come from the source vertex table itself, whose keys then exist
    by construction. Keys are distinct, so an inner join keeps each pair once.
    """
    p = distinct_rows(pairs.select(src, dst)).where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    if src_keys is not None:
        p = join_by_key(p, src_keys, src)
    return join_by_key(p, dst_keys, dst).select(src, dst)


@dataclass
class PropertyGraph:
    vertices: dict[str, VertexTable] = field(default_factory=dict)
    edges: dict[str, EdgeTable] = field(default_factory=dict)

    def add_vertices(self, v: VertexTable) -> PropertyGraph:
        self.vertices[v.label] = v
        return self

    def add_edges(self, e: EdgeTable) -> PropertyGraph:
        self.edges[e.label] = e
        return self

    def vertex_frame(self) -> DataFrame:
        """All vertices as ``(label, vertex_key)``."""
        parts = [v.df.select(F.lit(v.label).alias("label"), F.col(v.key).cast("bigint").alias("vertex_key"))
                 for v in self.vertices.values()]
        return _union(parts)

    def edge_frame(self, labels: list[str] | None = None) -> DataFrame:
        """All edges as ``(edge_label, src_label, src_key, dst_label, dst_key)``."""
        chosen = [e for e in self.edges.values() if labels is None or e.label in labels]
        parts = [e.df.select(F.lit(e.label).alias("edge_label"), F.lit(e.src_label).alias("src_label"),
                             F.col(e.src_key).cast("bigint").alias("src_key"),
                             F.lit(e.dst_label).alias("dst_label"),
                             F.col(e.dst_key).cast("bigint").alias("dst_key")) for e in chosen]
        return _union(parts)

    def match(self, edge_labels: list[str] | None = None, src_label: str | None = None,
              dst_label: str | None = None, src_properties: list[str] = (),
              dst_properties: list[str] = ()) -> DataFrame:
        """Bindings of ``(src)-[e]->(dst)``: one row per matching edge.

        Labels are optional filters. Requested properties come from the vertex
        tables; a label that lacks a property yields NULL for it.
        """
        parts = []
        for e in self.edges.values():
            if edge_labels is not None and e.label not in edge_labels:
                continue
            if src_label is not None and e.src_label != src_label:
                continue
            if dst_label is not None and e.dst_label != dst_label:
                continue
            rows = e.df.select(F.lit(e.label).alias("edge_label"), F.lit(e.src_label).alias("src_label"),
                               F.col(e.src_key).cast("bigint").alias("src_key"),
                               F.lit(e.dst_label).alias("dst_label"),
                               F.col(e.dst_key).cast("bigint").alias("dst_key"))
            rows = self._attach(rows, e.src_label, "src_key", "src_", src_properties)
            rows = self._attach(rows, e.dst_label, "dst_key", "dst_", dst_properties)
            parts.append(rows)
        return _union(parts)

    def _attach(self, rows: DataFrame, label: str, key_col: str, prefix: str, props) -> DataFrame:
        if not props:
            return rows
        v = self.vertices[label]
        have = [p for p in props if p in v.df.columns]
        side = v.df.select(F.col(v.key).cast("bigint").alias(key_col), *[F.col(p).alias(prefix + p) for p in have])
        rows = join_by_key(rows, side, key_col, "left")
        for p in props:
            if p not in have:
                rows = rows.withColumn(prefix + p, F.lit(None))
        return rows

    def in_degrees(self) -> DataFrame:
        """Number of edges arriving at each vertex that has any, as ``(label, vertex_key, in_degree)``.

        Edges are summed under each edge label first, since many end at one vertex; the sums are then dealt
        into tasks by the number of vertices.
        """
        ends = {e.dst_label for e in self.edges.values()}
        tasks = 1 + sum(tasks_for(self.vertices[label].df) for label in ends)
        parts = [e.df.groupBy(e.dst_key).agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(e.dst_label).alias("label"), F.col(e.dst_key).cast("bigint").alias("vertex_key"), "n")
            for e in self.edges.values()]
        return _union(parts).repartition(tasks, "label", "vertex_key").groupBy("label", "vertex_key").agg(
            F.sum("n").alias("in_degree"))

    def degrees(self) -> DataFrame:
        """Every vertex with its out- and in-degree; isolated vertices get 0 and 0.

        Vertices are dealt into tasks by their number, and the edges leaving them and the sums of those
        arriving to the same tasks.
        """
        v = self.vertex_frame()
        tasks = tasks_for(v)
        v = v.repartition(tasks, "label", "vertex_key")
        leaving = self.edge_frame().select(F.col("src_label").alias("label"), F.col("src_key").alias("vertex_key"))
        out_deg = leaving.repartition(tasks, "label", "vertex_key").groupBy("label", "vertex_key").agg(
            F.count(F.lit(1)).alias("out_degree"))
        in_deg = self.in_degrees().repartition(tasks, "label", "vertex_key")
        j = v.join(out_deg, ["label", "vertex_key"], "left").join(in_deg, ["label", "vertex_key"], "left")
        return j.select("label", "vertex_key", F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                        F.coalesce("in_degree", F.lit(0)).alias("in_degree"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def co_occurrence(memberships: DataFrame, group: str, member: str, chunk: int = 1000) -> DataFrame:
    """Number of groups containing each unordered pair of distinct members (``member_a < member_b``).

    Pairs are generated per group, but never from more than ``chunk`` x ``chunk``
    rows in one join key: a large group's members are hashed into chunks and
    each pair of chunks meets under its own key, so a group holding a large
    share of the rows is spread over many tasks. Pair counts are pre-combined
    on every partition before the shuffle.
    """
    m = memberships.select(group, member).where(F.col(group).isNotNull() & F.col(member).isNotNull()).distinct()
    sizes = m.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    m = m.join(sizes.where(F.col("__n") > 1), group)
    m = m.withColumn("__chunks", F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(chunk))).cast("int"))
    m = m.withColumn("__c", F.pmod(F.xxhash64(F.col(member)), F.col("__chunks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("__chunks") - 1)
    left = m.select(group, F.col(member).alias("a"), "__c",
                    F.explode(F.filter(others, lambda o: o >= F.col("__c"))).alias("__o"))
    left = left.select(group, "a", F.col("__c").alias("lo"), F.col("__o").alias("hi"))
    right = m.select(group, F.col(member).alias("b"), "__c",
                     F.explode(F.filter(others, lambda o: o <= F.col("__c"))).alias("__o"))
    right = right.select(group, "b", F.col("__o").alias("lo"), F.col("__c").alias("hi"))
    pairs = left.join(right, [group, "lo", "hi"]).where(F.col("a") != F.col("b"))
    # Within one chunk both orders of a pair appear; across chunks each appears once.
    pairs = pairs.where((F.col("lo") != F.col("hi")) | (F.col("a") < F.col("b")))
    pairs = pairs.select(F.least("a", "b").alias(f"{member}_a"), F.greatest("a", "b").alias(f"{member}_b"))
    return pairs.groupBy(f"{member}_a", f"{member}_b").agg(F.count(F.lit(1)).alias("together"))


def _stars(links: DataFrame) -> DataFrame:
    """One round of hanging every vertex ``a`` on a smaller one ``b``, keeping components as they are.

    First each vertex ties its larger neighbours to its smallest one, then its
    smaller neighbours; path lengths fall by a constant factor in each round.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    low = up.groupBy("a").agg(F.min("b").alias("m"))
    down = up.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return down.unionByName(low.withColumnRenamed("m", "b")).distinct()


def link_components(links: DataFrame) -> DataFrame:
    """For links between vertices ``a`` and ``b``: each linked vertex ``a`` above its component's smallest, ``b``.

    Runs until nothing changes; every round is checkpointed, so a lost executor costs one round.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        links = _stars(links).checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links
        before = state


def connected_components(vertices: DataFrame, memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Component of every member, linked through shared groups; the id is the smallest member.

    Each member is linked to the smallest member of each of its groups, which
    leaves a graph of members alone.
    """
    edges = memberships.select(group, member).where(F.col(group).isNotNull() & F.col(member).isNotNull())
    least = edges.groupBy(group).agg(F.min(member).alias("b"))
    roots = link_components(edges.join(least, group).select(F.col(member).alias("a"), "b"))
    members = vertices.select(member).where(F.col(member).isNotNull()).distinct()
    return members.join(roots.withColumnRenamed("a", member), member, "left").select(
        member, F.coalesce("b", member).alias("component_id"))
