"""An upserted table for streaming totals, written as versioned snapshots.

A stateful aggregation in ``update`` mode emits, per micro-batch, the new
totals of the keys it touched. ``upsert_into`` merges them into the latest
committed snapshot (keys not touched are carried over) and writes the result
as snapshot ``v=<batch id>``. A snapshot counts once its ``_SUCCESS`` marker
exists, so readers never see a half-written table, and a replayed batch
rebuilds its own snapshot from the one before it, so totals are replaced,
never added twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids of the complete snapshots of ``table_dir``, ascending."""
    fs, root, jvm = _filesystem(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if (status.isDirectory() and name.startswith(_PREFIX)
                and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def snapshot_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/{_PREFIX}{version:020d}"


def read_latest(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The latest complete snapshot, or an empty table of ``schema`` before the first batch."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snapshot_path(table_dir, versions[-1]))


def upsert_into(table_dir: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch's rows by ``keys``."""
    keys = list(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        earlier = [v for v in committed_versions(spark, table_dir) if v < batch_id]
        updates = batch.persist()
        try:
            if earlier:
                base = spark.read.parquet(snapshot_path(table_dir, earlier[-1]))
                merged = (base.join(updates.select(*keys), keys, "left_anti")
                          .unionByName(updates))
            else:
                merged = updates
            merged.write.mode("overwrite").parquet(snapshot_path(table_dir, batch_id))
        finally:
            updates.unpersist()

    return write
