"""Graph building blocks on DataFrames.

A graph is a pair of DataFrames: ``vertices(id)`` and undirected ``edges(src,
dst)`` stored once with ``src < dst`` (the simple graph). All operators are
joins and aggregations keyed by vertex id; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F


@dataclass
class Graph:
    vertices: DataFrame  # id
    edges: DataFrame     # src < dst, distinct


def graph_vertices(arcs: DataFrame, src: str = "user_id", dst: str = "friend_id") -> DataFrame:
    """Distinct non-null ids seen at either end of an arc, isolated ones included."""
    return (arcs.select(F.col(src).alias("id"))
            .unionByName(arcs.select(F.col(dst).alias("id")))
            .where(F.col("id").isNotNull())
            .distinct())


def simple_edges(arcs: DataFrame, src: str = "user_id", dst: str = "friend_id") -> DataFrame:
    """Undirected, loop-free, duplicate-free edges written with src < dst."""
    return (arcs.where(F.col(src).isNotNull() & F.col(dst).isNotNull()
                       & (F.col(src) != F.col(dst)))
            .select(F.least(src, dst).alias("src"), F.greatest(src, dst).alias("dst"))
            .distinct())


def simple_graph(arcs: DataFrame, src: str = "user_id", dst: str = "friend_id") -> Graph:
    return Graph(graph_vertices(arcs, src, dst), simple_edges(arcs, src, dst))


def edge_ends(edges: DataFrame) -> DataFrame:
    """Both ends of every edge as (id, other)."""
    return (edges.select(F.col("src").alias("id"), F.col("dst").alias("other"))
            .unionByName(edges.select(F.col("dst").alias("id"), F.col("src").alias("other"))))


def vertex_degrees(graph: Graph) -> DataFrame:
    """(id, degree) for every vertex; isolated vertices have degree 0."""
    counts = edge_ends(graph.edges).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))
    return (graph.vertices.join(counts, "id", "left")
            .select("id", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")))


def graph_stats(graph: Graph) -> DataFrame:
    """One row: n_vertices, n_edges and density = edges / vertices (0.0 when empty)."""
    spark = graph.vertices.sparkSession
    n = graph.vertices.agg(F.count(F.lit(1))).scalar()
    m = graph.edges.agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        n.alias("n_vertices"), m.alias("n_edges"),
        F.coalesce(F.try_divide(m.cast("double"), n.cast("double")), F.lit(0.0)).alias("density"))


def induced_subgraph(graph: Graph, keep: DataFrame) -> Graph:
    """Keep the given vertex ids and the edges with both ends among them."""
    ids = keep.select("id")
    edges = (graph.edges
             .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
             .select("src", "dst"))
    return Graph(ids, edges)


def degree_audit(arcs: DataFrame, src: str = "user_id", dst: str = "friend_id") -> DataFrame:
    """Vertices whose adjacency row sum differs from their degree in the multigraph.

    The multigraph has one edge per distinct non-null arc, loops included, so
    both directions of a friendship are two parallel edges. A loop adds 2 to the
    degree but is entered once on the adjacency diagonal, so exactly the
    vertices with loops are listed, and degree - adjacency_sum is their loop count.
    """
    multi = (arcs.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
             .select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    loop = F.col("a") == F.col("b")
    ends = (multi.select(F.col("a").alias("id"),
                         F.when(loop, 2).otherwise(1).alias("deg"), F.lit(1).alias("adj"))
            .unionByName(multi.where(~loop).select(F.col("b").alias("id"),
                                                    F.lit(1).alias("deg"), F.lit(1).alias("adj"))))
    sums = ends.groupBy("id").agg(F.sum("adj").cast("long").alias("adjacency_sum"),
                                  F.sum("deg").cast("long").alias("degree"))
    return sums.where(F.col("adjacency_sum") != F.col("degree"))
