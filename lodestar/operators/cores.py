"""Core numbers: how deep every vertex sits in the dense part of a graph.

Every vertex starts with its degree and then again and again takes the largest
k for which k of its neighbours have a value of k or more. The values only
fall, and where they stop they are the core numbers (Lü et al., 2016). A round
joins the edges with the values and counts the neighbours of each vertex by
value before they meet, so a hub costs one row for each different value among
its neighbours instead of one for each neighbour.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window, functions as F

from lodestar.functions.lineage import materialize
from lodestar.operators.graph import Graph, edge_ends

log = logging.getLogger(__name__)

ROUNDS_PER_CHECKPOINT = 4


def _lowered(ends: DataFrame, values: DataFrame) -> DataFrame:
    """(id, core): for every vertex the largest k that k of its neighbours reach."""
    by_value = (ends.join(values.select(F.col("id").alias("other"), "core"), "other")
                .groupBy("id", "core").agg(F.count(F.lit(1)).alias("n")))
    reaching = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("core")))
    return (by_value.select("id", F.least("core", reaching).alias("core"))
            .groupBy("id").agg(F.max("core").alias("core")))


def core_numbers(graph: Graph) -> DataFrame:
    """(id, core) of every vertex; an isolated vertex has 0."""
    ends = materialize(edge_ends(graph.edges))
    values = materialize(ends.groupBy("id").agg(F.count(F.lit(1)).alias("core")))
    before, total, rounds = None, values.agg(F.sum("core")).first()[0], 0
    while total != before:
        for _ in range(ROUNDS_PER_CHECKPOINT):
            values = _lowered(ends, values)
        values = materialize(values)
        before, total = total, values.agg(F.sum("core")).first()[0]
        rounds += ROUNDS_PER_CHECKPOINT
    log.info("core numbers settled within %d rounds", rounds)
    return (graph.vertices.join(values, "id", "left")
            .select("id", F.coalesce("core", F.lit(0)).cast("int").alias("core")))
