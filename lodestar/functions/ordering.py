"""Distributed global ranks and running totals.

A window without ``partitionBy`` moves every row into one task. These helpers
keep the work spread out: ranks come from a range-partitioned sort plus one
offset per partition, and running totals are computed per fixed-size block of
an integer order column, with one carried-in offset per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from lodestar.functions.lineage import materialize

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a dense 1..n ``rank_col`` following ``order`` without a single-task window.

    The sorted data is materialized so partition boundaries cannot move; the
    per-partition row counts (one row per partition, not per input row) become
    offsets that are added to each row's position within its partition.
    """
    ordered = materialize(df.orderBy(*order))
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    counts = (tagged.groupBy(F.shiftright("_mid", 33).alias("_part"))
              .agg(F.count(F.lit(1)).alias("_n"))
              .collect())
    rows, running = [], 0
    for part, n in sorted(counts):
        rows.append((part, running))
        running += n
    offsets = F.broadcast(df.sparkSession.createDataFrame(rows, "_part BIGINT, _offset BIGINT"))
    return (tagged.withColumn("_part", F.shiftright("_mid", 33)).join(offsets, "_part")
            .withColumn(rank_col, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
            .drop("_mid", "_part", "_offset"))


def running_totals(df: DataFrame, partition_cols: Sequence[str], order_col: str,
                   sum_cols: Sequence[str], tie_cols: Sequence[str] = (),
                   count_col: str = "t", block_size: int = 1 << 16,
                   suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``sum_cols`` and a running row count per partition.

    ``order_col`` must be an integer column. Rows are cut into blocks of
    ``block_size`` consecutive order values, so one very long partition is
    spread over many window tasks; each block then adds the totals of the
    blocks before it, which are few (one row per block).
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))
    keys = list(partition_cols) + ["_block"]
    within = (Window.partitionBy(*keys).orderBy(F.col(order_col), *[F.col(c) for c in tie_cols])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = blocked.withColumn("_t_local", F.count(F.lit(1)).over(within))
    for c in sum_cols:
        local = local.withColumn(f"_{c}_local", F.sum(c).over(within))
    totals = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_t_block"),
                                         *[F.sum(c).alias(f"_{c}_block") for c in sum_cols])
    before = (Window.partitionBy(*partition_cols).orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys,
                            F.coalesce(F.sum("_t_block").over(before), F.lit(0)).alias("_t_off"),
                            *[F.coalesce(F.sum(f"_{c}_block").over(before), F.lit(0))
                              .alias(f"_{c}_off") for c in sum_cols])
    out = local.join(offsets, keys)
    out = out.withColumn(count_col, F.col("_t_local") + F.col("_t_off"))
    for c in sum_cols:
        out = out.withColumn(f"{c}{suffix}", F.col(f"_{c}_local") + F.col(f"_{c}_off"))
    drop = ["_block", "_t_local", "_t_off"] + [f"_{c}_local" for c in sum_cols] + \
        [f"_{c}_off" for c in sum_cols]
    return out.drop(*drop)
