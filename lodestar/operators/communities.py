"""Communities of high modularity by parallel local moves and contraction.

As in the Louvain method (Blondel et al., 2008), vertices move to the
neighbouring community that raises modularity most, until few gain from it; then each
community becomes one vertex of a smaller graph and the moves go on there. Here
all vertices look at the same state of a round, so in each round only a random
half may move, which keeps neighbours from swapping places for ever.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import materialize, written
from lodestar.operators.components import connected_components
from lodestar.operators.graph import Graph, edge_ends

log = logging.getLogger(__name__)


def _moved(ends: DataFrame, state: DataFrame, twice_m: float, turn: int) -> DataFrame:
    """One round: (id, k, community, better) from ``ends(id, other, w)`` and ``state(id, k, community)``.

    ``better`` tells whether another community suits a vertex better, also if it waits in this round.
    Totals are joined by a shuffle, since sending them to all tasks in every round would load the driver.
    """
    totals = state.groupBy("community").agg(F.sum("k").alias("total")).hint("merge")
    links = (ends.join(state.select(F.col("id").alias("other"), "community"), "other")
             .groupBy("id", "community").agg(F.sum("w").alias("w")))
    stay = state.select("id", "community", F.lit(0.0).alias("w"))  # a vertex may have no link into its own community
    options = (links.unionByName(stay).groupBy("id", "community").agg(F.sum("w").alias("w")).join(totals, "community")
               .join(state.select("id", "k", F.col("community").alias("own")), "id"))
    others = F.col("total") - F.when(F.col("community") == F.col("own"), F.col("k")).otherwise(0.0)
    gain = F.round(F.col("w") - F.col("k") * others / F.lit(twice_m), 9)
    best = options.groupBy("id").agg(F.first("k").alias("k"), F.first("own").alias("own"),
                                     F.max(F.struct(gain.alias("gain"), (-F.col("community")).alias("c"))).alias("best"),
                                     F.max(F.when(F.col("community") == F.col("own"), gain)).alias("now"))
    better = F.col("best.gain") > F.col("now")
    goes = better & (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0)
    return best.select("id", "k", F.when(goes, -F.col("best.c")).otherwise(F.col("own")).alias("community"), better.alias("better"))


def _settle(ends: DataFrame, state: DataFrame, n: int, twice_m: float, max_rounds: int, least_moves: float,
            first_turn: int) -> tuple[DataFrame, int]:
    """Rounds of moves until no more than the share ``least_moves`` of the ``n`` vertices gain from one; also how many still did."""
    for turn in range(first_turn, first_turn + max_rounds):
        moved = written(_moved(ends, state, twice_m, turn))
        state = moved.select("id", "k", "community")
        n_better = moved.where("better").count()
        if n_better <= least_moves * n:
            break
    log.info("moves settled after %d rounds on %d vertices", turn - first_turn + 1, n)
    return state, n_better


def modularity_communities(graph: Graph, max_rounds: int = 12, least_moves: float = 0.1) -> DataFrame:
    """(id, community): every vertex with the smallest id of its community.

    Each community is connected by edges among its members; an isolated vertex is alone.
    The moves on a graph end when no more than the share ``least_moves`` of its vertices
    gain from one, or after ``max_rounds``: what they leave undone, the smaller graph
    does in fewer steps. All is done when no vertex gains from a move.
    """
    edges, vertices = materialize(graph.edges.select("src", "dst")), materialize(graph.vertices.select("id"))
    twice_m = 2.0 * edges.count()
    ends = materialize(edge_ends(edges).withColumn("w", F.lit(1.0)))
    member = ends.groupBy("id").agg(F.sum("w").alias("k")).select("id", F.col("id").alias("node"))
    state = materialize(ends.groupBy("id").agg(F.sum("w").alias("k")).select("id", "k", F.col("id").alias("community")))
    n, n_better, levels, stuck = state.count(), 1, 0, False
    while n and n_better and not stuck and levels < 40:
        settled, n_better = _settle(ends, state, n, twice_m, max_rounds, least_moves, levels * max_rounds)
        to = settled.select(F.col("id").alias("node"), "community")
        member = written(member.join(to, "node").select("id", F.col("community").alias("node")))
        state = written(settled.groupBy("community").agg(F.sum("k").alias("k"))
                            .select(F.col("community").alias("id"), "k", "community"))
        before, n, levels = n, state.count(), levels + 1
        stuck = n == before and n_better > least_moves * n
        # links inside a new vertex don't matter for its moves, only for its weight k
        ends = written(ends.join(settled.select("id", F.col("community").alias("a")), "id")
                           .join(settled.select(F.col("id").alias("other"), F.col("community").alias("b")), "other")
                           .where("a != b").groupBy(F.col("a").alias("id"), F.col("b").alias("other")).agg(F.sum("w").alias("w")))
    a, b = (member.select(F.col("id").alias(end), F.col("node").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    inside = edges.join(a, "src").join(b, "dst").where("a = b").select("src", "dst")
    return connected_components(Graph(vertices, inside)).withColumnRenamed("component", "community")


def community_ties(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """(community, members, edges_inside, edges_leaving) of every community."""
    a, b = (communities.select(F.col("id").alias(end), F.col("community").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    ends = (edges.join(a, "src").join(b, "dst")
            .select(F.explode(F.array_distinct(F.array("a", "b"))).alias("community"), (F.col("a") == F.col("b")).alias("inside"))
            .groupBy("community").agg(F.count_if("inside").alias("edges_inside"), F.count_if(~F.col("inside")).alias("edges_leaving")))
    return (communities.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
            .join(ends, "community", "left").na.fill(0, ["edges_inside", "edges_leaving"]))
