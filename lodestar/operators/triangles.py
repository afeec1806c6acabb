"""Triangles and clustering coefficients.

Each edge is directed from its end of smaller degree to the other one, which
leaves no vertex with more than sqrt(2 * edges) outgoing edges, however many
friends a hub has. Two outgoing edges of a vertex are a wedge, and a wedge whose
open ends are joined by an edge is a triangle, found exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import materialize
from lodestar.functions.pairing import spread_join
from lodestar.operators.graph import Graph, vertex_degrees


def directed_by_degree(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """(a, b, place) for every edge: a has the smaller (degree, id); ``place`` orders the ends b."""
    ends = edges.join(degrees.select(F.col("id").alias("src"), F.col("degree").alias("d_src")), "src").join(
        degrees.select(F.col("id").alias("dst"), F.col("degree").alias("d_dst")), "dst")
    src, dst = F.struct("d_src", "src"), F.struct("d_dst", "dst")
    return ends.select(F.when(src < dst, F.col("src")).otherwise(F.col("dst")).alias("a"),
                       F.when(src < dst, F.col("dst")).otherwise(F.col("src")).alias("b"),
                       F.greatest("d_src", "d_dst").alias("d"))


def triangles(graph: Graph, degrees: DataFrame) -> DataFrame:
    """(a, b, c), one row for each triangle."""
    out = materialize(directed_by_degree(graph.edges, degrees))
    wedges = (spread_join(out, out.select("a", F.col("b").alias("c"), F.col("d").alias("d_c")), "a")
              .where(F.struct("d", "b") < F.struct("d_c", "c")))
    closing = out.select(F.col("a").alias("b"), F.col("b").alias("c"))
    return wedges.join(closing, ["b", "c"], "left_semi").select("a", "b", "c")


def triangle_clustering(graph: Graph) -> DataFrame:
    """(id, degree, triangles, clustering) of every vertex.

    ``clustering`` is the share of pairs of neighbours that are neighbours of
    each other, null for a vertex with fewer than two.
    """
    degrees = materialize(vertex_degrees(graph))
    counts = (triangles(graph, degrees).select(F.explode(F.array("a", "b", "c")).alias("id"))
              .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return (degrees.join(counts, "id", "left").na.fill(0, ["triangles"])
            .select("id", "degree", "triangles", F.when(F.col("degree") > 1, F.col("triangles") / pairs).alias("clustering")))
