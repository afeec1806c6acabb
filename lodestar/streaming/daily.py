"""The most frequent items of every feed day, kept current while files arrive.

A file belongs to the day in its name, however late it lands. Each batch
writes its item counts under ``counts/day=.../batch=...`` and then lists again
only the days it touched, from all their counts. A batch that runs again
replaces its own counts, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lodestar.sources import feed
from lodestar.streaming.sketch import feed_stream
from lodestar.streaming.upsert import read_latest, upsert_into

TOP_SCHEMA = "day DATE, rank INT, item BIGINT, n BIGINT"
COUNTS_SCHEMA = "item BIGINT, n BIGINT, day DATE, batch BIGINT"


def file_day(file_name: Column) -> Column:
    """The yyyy-MM-dd date between the first and second '/' of a file name, else null."""
    return F.regexp_extract(file_name, r"\A[^/]*/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")


def daily_counts(lines: DataFrame) -> DataFrame:
    """(day, item, n) of the valid items in files that name a day."""
    return (feed.valid_items(lines).select(file_day(F.col("file_name")).alias("day"), "item")
            .where(F.col("day").isNotNull())
            .groupBy("day", "item").agg(F.count(F.lit(1)).alias("n")))


def top_of_days(counts: DataFrame, k: int = 10) -> DataFrame:
    """(day, rank, item, n): the ``k`` items with most occurrences each day, ties by smaller item."""
    order = Window.partitionBy("day").orderBy(F.desc("n"), F.asc("item"))
    return (counts.groupBy("day", "item").agg(F.sum("n").alias("n"))
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("day", "rank", "item", "n"))


def fold_days(out_dir: str, k: int = 10) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a batch of feed lines and lists its days again."""
    counts_dir, write_lists = f"{out_dir}/counts", upsert_into(f"{out_dir}/daily_top", ["day"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (daily_counts(batch).withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(counts_dir))
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(counts_dir).where(F.col("batch") <= batch_id)
        days = [r.day for r in counts.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        if days:
            write_lists(top_of_days(counts.where(F.col("day").isin(days)), k), batch_id)

    return fold


def run_daily_top(spark: SparkSession, source: str, out_dir: str, k: int = 10,
                  batch_bytes: int = 16 << 30) -> DataFrame:
    """Take in every feed file now available at ``source`` and return the lists of all days.

    Writes ``counts`` and ``daily_top`` under ``out_dir``; its checkpoint in
    ``_checkpoints/daily_top`` makes another run resume after the last file.
    """
    query = (feed_stream(spark, source, batch_bytes)
             .writeStream.foreachBatch(fold_days(out_dir, k))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/daily_top")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest(spark, f"{out_dir}/daily_top", TOP_SCHEMA)
