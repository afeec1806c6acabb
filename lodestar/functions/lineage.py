"""Materialization helpers for iterative jobs.

A loop that rebuilds a DataFrame from the previous round grows its plan every
round; reliable checkpoints in the session's shared checkpoint folder cut that
plan and survive the loss of an executor, which a local or cached copy does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodestar.session import checkpoint_root, scratch_folder


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``key`` set to ``value`` for a while."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the reliable checkpoint folder and cut its lineage.

    Its shuffle files are removed at once: nothing reads them again, and those of
    many rounds would fill the disks before Spark notices that they are free.
    """
    checkpoint_root(df.sparkSession)
    with _setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        return df.select("*").checkpoint(eager=True)  # a new plan, which takes the setting


def written(df: DataFrame) -> DataFrame:
    """``df`` as a Parquet table in the shared folder, read again.

    For loops of joins: a checkpoint keeps what the optimizer knows about its
    columns, which doubles with every renamed copy that a round joins, until
    planning takes longer than the work. A table starts afresh.
    """
    path = scratch_folder(df.sparkSession, "round")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``max_rows``.

    Larger inputs are returned unchanged, so Spark plans a shuffle join for them.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def materialize_partitioned(df: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Checkpoint ``df`` hash-partitioned on ``keys`` and keep that partitioning known.

    Later joins on the same keys then shuffle only their other side. Adaptive
    execution can hide the partitioning of the checkpointed plan, so it is
    suspended for this one write and restored afterwards.
    """
    with _setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return materialize(df.repartition(partitions, *keys))


@contextmanager
def copartitioned_by_part_of_keys(spark: SparkSession) -> Iterator[None]:
    """Joins planned meanwhile leave two sides in place that are partitioned alike on some of the join's keys."""
    with _setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        yield
