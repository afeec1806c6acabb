"""Homes for the vertices of a graph, so that most edges stay at home.

Jobs that send much along every edge gain when friends are stored together: what
passes within a home is not shuffled. The homes steer only where rows lie; a
graph without close groups gets the same results at a higher cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import materialize_partitioned

ROUNDS = 16
HOMES_PER_PARTITION = 16  # many small ones fill the partitions evenly
MAX_GROUP = 1_000


def homes(vertices: DataFrame, ends: DataFrame, partitions: int) -> DataFrame:
    """(id, home) for ``vertices(id)`` and both ``ends(id, other)`` of every edge.

    Each vertex takes the label that most of its neighbours have, half of the
    vertices in each round. The groups of equal labels are dealt to the homes;
    of a group of more than ``MAX_GROUP`` vertices each part has its own.
    """
    own = vertices.select("id", F.col("id").alias("other"))
    known = materialize_partitioned(ends.select("id", "other").unionByName(own), partitions, "other")
    labels = vertices.select(F.col("id").alias("other"), F.col("id").alias("label")).repartition(partitions, "other")
    for k in range(ROUNDS):
        moves = F.pmod(F.xxhash64("id", F.lit(k)), F.lit(2)) == 0
        votes = (known.where((F.col("id") == F.col("other")) | moves).join(labels, "other")
                 .select("id", "label", F.when(F.col("id") == F.col("other"), 0).otherwise(1).alias("vote"))
                 .repartition(partitions, "id").groupBy("id", "label").agg(F.sum("vote").alias("votes")))
        labels = votes.groupBy(F.col("id").alias("other")).agg(F.max_by("label", F.struct("votes", F.xxhash64("label"))).alias("label"))
    labels = materialize_partitioned(labels.select(F.col("other").alias("id"), "label"), partitions, "id")
    large = labels.groupBy("label").agg(F.ceil(F.count(F.lit(1)) / MAX_GROUP).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    return (labels.join(F.broadcast(large), "label", "left")
            .select("id", F.pmod(F.xxhash64("label", part), F.lit(HOMES_PER_PARTITION * partitions)).cast("int").alias("home")))
