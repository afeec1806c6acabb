"""Connected components by alternating large-star and small-star steps.

This is the algorithm of Kiveris et al. (2014): O(log^2 n) rounds of keyed
aggregations and joins, with each round's edge table checkpointed. A hub
vertex is handled by partial aggregation (its minimum neighbour) plus a keyed
join, never by collecting its neighbourhood. Rounds end when the
edges stay as they are; the result is returned only after an exact check that
every input edge joins two vertices of the same label: every label is a vertex of the labelled vertex's component and the
component minimum labels itself, so a consistent labelling is the answer.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import materialize
from lodestar.operators.graph import Graph

log = logging.getLogger(__name__)


def _both_directions(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
            .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))))


def _normalize(pairs: DataFrame) -> DataFrame:
    return (pairs.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct())


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    both = _both_directions(edges)
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = (both.where(F.col("v") > F.col("u")).join(mins, "u")
           .select(F.col("v").alias("a"), F.col("m").alias("b")))
    return _normalize(out)


def small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))  # v < u
    mins = down.groupBy("u").agg(F.min("v").alias("m"))
    out = (down.join(mins, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
           .unionByName(mins.select(F.col("u").alias("a"), F.col("m").alias("b"))))
    return _normalize(out)


def _labels(vertices: DataFrame, star_edges: DataFrame) -> DataFrame:
    mins = (_both_directions(star_edges).groupBy("u")
            .agg(F.min("v").alias("m")).withColumnRenamed("u", "id"))
    return (vertices.select("id").join(mins, "id", "left")
            .select("id", F.least(F.col("id"), F.coalesce("m", F.col("id"))).alias("component")))


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of distinct ``edges`` and 128 bits that tell them from others, without comparing row by row."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.xxhash64("dst", "src", F.lit(1)))).first())


def connected_components(graph: Graph, max_rounds: int = 200) -> DataFrame:
    """(id, component): component is the smallest vertex id of the component."""
    original = materialize(graph.edges.select("src", "dst"))
    edges, before = original, _fingerprint(original)
    for round_no in range(1, max_rounds + 1):
        edges = materialize(small_star(large_star(edges)))
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    labels = materialize(_labels(graph.vertices, edges))
    ends = (original.join(labels.select(F.col("id").alias("src"), F.col("component").alias("c1")), "src")
            .join(labels.select(F.col("id").alias("dst"), F.col("component").alias("c2")), "dst"))
    if not ends.where(F.col("c1") != F.col("c2")).isEmpty():
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    log.info("components converged after %d rounds", round_no)
    return labels


def component_sizes(graph: Graph, labels: DataFrame) -> DataFrame:
    """(component, n_vertices, n_edges) of every component."""
    nv = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = (graph.edges.join(labels.select(F.col("id").alias("src"), "component"), "src")
          .groupBy("component").agg(F.count(F.lit(1)).alias("n_edges")))
    return (nv.join(ne, "component", "left")
            .select("component", "n_vertices",
                    F.coalesce("n_edges", F.lit(0)).cast("long").alias("n_edges")))


def seed_component(graph: Graph, labels: DataFrame, seed: int) -> Graph:
    """The component that holds ``seed``; an unknown seed gives an empty graph."""
    label = labels.where(F.col("id") == F.lit(seed)).select("component")
    members = labels.join(label, "component", "left_semi").select("id")
    edges = (graph.edges.join(members.withColumnRenamed("id", "src"), "src", "left_semi")
             .select("src", "dst"))
    return Graph(members, edges)
