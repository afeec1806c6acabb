"""Densest subgraph by batched peeling (Bahmani, Kumar and Vassilvitskii 2012).

Each round removes, all at once, every vertex whose degree is not above
2(1+eps) times the current density, so the loop runs O(log n / eps) rounds.
A round is three keyed shuffles (degrees, then the two edge-end semi joins);
only two numbers per round reach the driver, and each round's graph is a
reliable checkpoint, so the plan never grows and a lost executor only costs
the current round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import materialize
from lodestar.operators.graph import Graph, induced_subgraph, vertex_degrees


@dataclass
class PeelResult:
    members: DataFrame      # (id, degree) of the densest graph, degree inside it
    trace: DataFrame        # (round, n_vertices, n_edges, density) entering each round
    graph_vertices: int
    graph_edges: int
    dense_vertices: int
    dense_edges: int
    dense_edge_table: DataFrame
    n_rounds: int

    @property
    def graph_density(self) -> float:
        return self.graph_edges / self.graph_vertices if self.graph_vertices else 0.0

    @property
    def dense_density(self) -> float:
        return self.dense_edges / self.dense_vertices if self.dense_vertices else 0.0


def peel_threshold(n: int, m: int, epsilon: float) -> float:
    """2(1+eps)(m/n), evaluated in doubles in that order."""
    return 2.0 * (1.0 + epsilon) * (float(m) / float(n))


def _size(degrees: DataFrame) -> tuple[int, int]:
    row = degrees.agg(F.count(F.lit(1)).alias("n"),
                      F.coalesce(F.sum("degree"), F.lit(0)).alias("d")).first()
    return int(row["n"]), int(row["d"]) // 2


def one_peel_round(graph: Graph, epsilon: float = 0.1) -> DataFrame:
    """(id, degree) of the vertices kept by one round, degree inside the kept graph."""
    degrees = materialize(vertex_degrees(graph))
    n, m = _size(degrees)
    if n == 0:
        return degrees
    keep = degrees.where(F.col("degree") > F.lit(peel_threshold(n, m, epsilon))).select("id")
    return vertex_degrees(induced_subgraph(graph, keep))


def densest_subgraph(graph: Graph, epsilon: float = 0.1) -> PeelResult:
    """Peel until no vertex remains and keep the earliest graph of highest density.

    The whole graph competes too, and a later graph replaces the best one only
    when strictly denser.
    """
    if epsilon < 0:
        raise ValueError("epsilon must be non-negative")
    spark = graph.vertices.sparkSession
    current = Graph(materialize(graph.vertices.select("id")),
                    materialize(graph.edges.select("src", "dst")))
    trace: list[tuple[int, int, int, float]] = []
    best = None
    while True:
        degrees = materialize(vertex_degrees(current))
        n, m = _size(degrees)
        if n == 0:
            break
        density = m / n
        trace.append((len(trace) + 1, n, m, density))
        if best is None or density > best[2]:
            best = (n, m, density, degrees, current.edges)
        keep = degrees.where(F.col("degree") > F.lit(peel_threshold(n, m, epsilon))).select("id")
        nxt = induced_subgraph(current, keep)
        current = Graph(materialize(nxt.vertices), materialize(nxt.edges))
    trace_df = spark.createDataFrame(
        trace, "round INT, n_vertices BIGINT, n_edges BIGINT, density DOUBLE")
    if best is None:
        empty = spark.createDataFrame([], "id BIGINT, degree BIGINT")
        return PeelResult(empty, trace_df, 0, 0, 0, 0,
                          spark.createDataFrame([], "src BIGINT, dst BIGINT"), 0)
    first = trace[0]
    return PeelResult(best[3], trace_df, first[1], first[2], best[0], best[1], best[4],
                      len(trace))
