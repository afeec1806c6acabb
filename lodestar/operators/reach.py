"""How many vertices lie within a number of steps of each vertex.

Every vertex keeps a HyperLogLog sketch of the vertices it has reached, about
two kilobytes however many they are. In each step the sketches travel along the
edges and are merged where they arrive, so no list of vertices is ever built.

Friends are stored together where the graph allows it. Only sketches for another
home are shuffled, merged to one for each vertex and home that they come from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import copartitioned_by_part_of_keys, materialize, materialize_partitioned
from lodestar.operators.graph import Graph, edge_ends
from lodestar.operators.neighbourhoods import homes

LOG_REGISTERS = 11  # a relative standard error of 2.3%
VERTICES_PER_PARTITION = 25_000


def reach_by_hops(graph: Graph, max_hops: int = 6, log_registers: int = LOG_REGISTERS) -> DataFrame:
    """(id, hops, reach): the other vertices within 1 to ``max_hops`` edges of each vertex.

    ``reach`` is exact for one hop and for small neighbourhoods, else estimated with the
    error of ``2 ** log_registers`` registers; it never falls as hops grow.
    """
    spark = graph.vertices.sparkSession
    vertices, ends = materialize(graph.vertices.select("id")), materialize(edge_ends(graph.edges))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-vertices.count() // VERTICES_PER_PARTITION))
    home = materialize(homes(vertices, ends, parts))
    placed = (ends.join(home.withColumnRenamed("home", "to"), "id")
              .join(home.withColumnRenamed("id", "other"), "other").select("home", "other", "to", "id"))
    placed = materialize_partitioned(placed, parts, "home")

    own = home.select("home", "id", F.col("id").alias("other"))
    first = (placed.select(F.col("to").alias("home"), "id", "other").unionByName(own).repartition(parts, "home").groupBy("home", "id")
             .agg(F.hll_sketch_agg("other", log_registers).alias("seen"), (F.count(F.lit(1)) - 1).alias("reach")))
    steps = [materialize_partitioned(first, parts, "home")]
    merged = F.hll_union_agg("seen").alias("seen")
    with copartitioned_by_part_of_keys(spark):
        while len(steps) < max_hops:
            before = steps[-1]
            sent = before.select("home", F.col("id").alias("other"), "seen").join(placed.hint("shuffle_hash"), ["home", "other"])
            inside = sent.where("home = to").groupBy("home", "id").agg(merged)
            outside = (sent.where("home != to").groupBy("home", "to", "id").agg(merged)
                       .select(F.col("to").alias("home"), "id", "seen").repartition(parts, "home").groupBy("home", "id").agg(merged))
            seen = F.col("seen")
            for more in ("inside", "outside"):
                seen = F.when(F.col(more).isNull(), seen).otherwise(F.hll_union(seen, more))
            after = (before.join(inside.withColumnRenamed("seen", "inside"), ["home", "id"], "left")
                     .join(outside.withColumnRenamed("seen", "outside"), ["home", "id"], "left")
                     .select("home", "id", seen.alias("seen"), F.col("reach").alias("least")))
            counted = after.select("home", "id", "seen", F.greatest("least", F.hll_sketch_estimate("seen") - 1).alias("reach"))
            last = len(steps) == max_hops - 1
            steps.append(materialize_partitioned(counted.drop("seen") if last else counted, parts, "home"))
    return reduce(DataFrame.unionByName, [s.select("id", F.lit(k).alias("hops"), "reach") for k, s in enumerate(steps, 1)])
