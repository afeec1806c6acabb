"""Joins that pair many rows of one key with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import broadcast_if_small, materialize

CROWD = 1_000
MAX_BROADCAST_KEYS = 1_000_000


def spread_join(left: DataFrame, right: DataFrame, key: str, crowd: int = CROWD) -> DataFrame:
    """The inner join of two tables of distinct rows on ``key``, with frequent keys dealt to many tasks.

    A key with m and n rows gives m*n pairs, far more than its input size tells,
    so each side's rows of a key are cut into blocks of about ``crowd`` and every
    two blocks meet under a key of their own. The number of partitions is fixed,
    because adaptive execution would merge blocks by their small input again.
    """
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / crowd).cast("int").alias(name))

    crowded = broadcast_if_small(
        materialize(blocks(left, "_nx").join(blocks(right, "_ny"), key).where("_nx > 1 OR _ny > 1")),
        MAX_BROADCAST_KEYS)
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        n_own, n_other = (F.coalesce(f"_n{c}", F.lit(1)) for c in (own, other))
        return (side.join(crowded, key, "left")
                .select(*side.columns, F.pmod(F.xxhash64(*side.columns), n_own).cast("int").alias(f"_{own}"),
                        F.explode(F.sequence(F.lit(0), n_other - 1)).alias(f"_{other}"))
                .repartition(partitions, key, "_x", "_y"))

    return dealt(left, "x", "y").join(dealt(right, "y", "x"), [key, "_x", "_y"]).drop("_x", "_y")
