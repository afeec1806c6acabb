"""Ranked adjacency and the conductance sweep over a score ordering.

Vertices are ranked 1..n by score (descending, ties by id) with a distributed
global rank. Each edge is charged to the later of its two ranks, so the edges
inside prefix r are a running sum; the volume is a running sum of degrees.
Both running sums are computed per block of ranks, never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import broadcast_if_small, materialize
from lodestar.functions.ordering import global_rank, running_totals
from lodestar.operators.graph import Graph, edge_ends, vertex_degrees


def rank_by_score(scores: DataFrame) -> DataFrame:
    """(rank, id, score): rank 1 is the highest score, ties by smaller id."""
    ranked = global_rank(scores.select("id", "score"), [F.desc("score"), F.asc("id")])
    return ranked.select(F.col("rank").cast("long"), "id", "score")


def ranked_adjacency(graph: Graph, ranks: DataFrame) -> DataFrame:
    """(src_rank, dst_rank, weight = 1) for both directions of every edge."""
    r = ranks.select("id", "rank")
    return (edge_ends(graph.edges)
            .join(r.withColumnRenamed("rank", "src_rank"), "id")
            .join(r.select(F.col("id").alias("other"), F.col("rank").alias("dst_rank")), "other")
            .select("src_rank", "dst_rank", F.lit(1).cast("long").alias("weight")))


def conductance_sweep(graph: Graph, ranks: DataFrame, denominator: str = "volume",
                      block_size: int = 1 << 16) -> DataFrame:
    """(rank, id, score, volume, cut, conductance) for every prefix of the ranking.

    volume = degree sum of ranks <= r; cut = volume - 2 * edges inside; the
    conductance is cut / volume (null when the volume is 0). With
    ``denominator="min"`` it divides by the smaller of the two sides' volumes.
    """
    r = ranks.select("id", "rank", "score")
    degrees = vertex_degrees(graph)
    charged = (graph.edges
               .join(r.select(F.col("id").alias("src"), F.col("rank").alias("rs")), "src")
               .join(r.select(F.col("id").alias("dst"), F.col("rank").alias("rd")), "dst")
               .groupBy(F.greatest("rs", "rd").alias("rank"))
               .agg(F.count(F.lit(1)).alias("closed")))
    per_rank = (r.join(degrees, "id")
                .join(charged, "rank", "left")
                .select("rank", "id", "score", F.col("degree").cast("long").alias("degree"),
                        (F.col("degree") - 2 * F.coalesce("closed", F.lit(0))).cast("long")
                        .alias("delta")))
    swept = materialize(running_totals(per_rank, [], "rank", ["degree", "delta"],
                                       count_col="_n", block_size=block_size))
    volume = F.col("degree_cum").cast("long")
    cut = F.col("delta_cum").cast("long")
    if denominator == "min":
        total = swept.agg(F.sum("degree")).scalar()
        denom = F.least(volume, total - volume)
    else:
        denom = volume
    return swept.select("rank", "id", "score", volume.alias("volume"), cut.alias("cut"),
                        F.try_divide(cut.cast("double"), denom.cast("double"))
                        .alias("conductance"))


MAX_BROADCAST_SEEDS = 100_000


def seed_communities(graph: Graph, scores: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """(seed, rank, id, community_size, conductance): the best sweep prefix of every seed.

    ``scores(seed, id, score)`` holds each seed's PageRank over its component.
    Each seed's vertices are ranked by descending score (ties by id) with one
    range-partitioned sort over all seeds and a per-seed offset, so a seed
    whose component is most of the graph is still spread over many tasks.
    The prefix conductance is cut / min(volume, component volume - volume),
    which is undefined for the whole component; the community is the prefix
    with the smallest conductance, the shorter one on ties.

    The per-seed tables (rank offsets, component volumes, best prefixes) have
    one row per seed; joining them by seed would send a whole component to
    one task, so they are broadcast once a count shows at most
    ``MAX_BROADCAST_SEEDS`` seeds. Beyond that, seeds are many and a shuffle
    join on seed spreads well.
    """
    ordered = global_rank(scores.select("seed", "id", "score"),
                          [F.asc("seed"), F.desc("score"), F.asc("id")], "_g")
    starts = materialize(ordered.groupBy("seed").agg(F.min("_g").alias("_g0")))
    r = materialize(ordered.join(broadcast_if_small(starts, MAX_BROADCAST_SEEDS), "seed")
                    .select("seed", "id", (F.col("_g") - F.col("_g0") + 1).alias("rank")))
    degrees = vertex_degrees(graph)
    charged = (graph.edges
               .join(r.select("seed", F.col("id").alias("src"), F.col("rank").alias("rs")), "src")
               .join(r.select("seed", F.col("id").alias("dst"), F.col("rank").alias("rd")),
                     ["seed", "dst"])
               .groupBy("seed", F.greatest("rs", "rd").alias("rank"))
               .agg(F.count(F.lit(1)).alias("closed")))
    per_rank = (r.join(degrees, "id")
                .join(charged, ["seed", "rank"], "left")
                .select("seed", "rank", "id", F.col("degree").cast("long").alias("degree"),
                        (F.col("degree") - 2 * F.coalesce("closed", F.lit(0))).cast("long")
                        .alias("delta")))
    swept = materialize(running_totals(per_rank, ["seed"], "rank", ["degree", "delta"],
                                       count_col="_n", block_size=block_size))
    totals = broadcast_if_small(
        materialize(swept.groupBy("seed").agg(F.sum("degree").alias("_total"))),
        MAX_BROADCAST_SEEDS)
    volume = F.col("degree_cum")
    phi = F.try_divide(F.col("delta_cum").cast("double"),
                       F.least(volume, F.col("_total") - volume).cast("double"))
    prefixes = swept.join(totals, "seed").select("seed", "rank", "id", phi.alias("phi"))
    best = materialize(
        prefixes.where(F.col("phi").isNotNull()).groupBy("seed")
        .agg(F.min_by(F.struct("rank", "phi"), F.struct("phi", "rank")).alias("_best"))
        .select("seed", F.col("_best.rank").alias("community_size"),
                F.col("_best.phi").alias("conductance")))
    return (prefixes.join(broadcast_if_small(best, MAX_BROADCAST_SEEDS), "seed")
            .where(F.col("rank") <= F.col("community_size"))
            .select("seed", "rank", "id", "community_size", "conductance"))
