"""Arm statistics maintained over a stream of pull-log files.

A repeated delivery has the event_id and logged_at of the first one, however
late and in whichever file it comes. So each batch drops repeats within itself
and those of pulls that earlier batches accepted, which are stored by day, so
that only the days a batch touches are read. Nothing is dropped for being
late. The ids are stored as the files are read, repeats included: after the
shuffle that drops repeats, every task would write a small file for every day.
Rows are stored under the number of their batch, and the totals are a snapshot
for each batch, so a batch that runs again replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodestar.sources.pulls import REWARD_THRESHOLD, binary_reward
from lodestar.sources.tables import PULL_LOG
from lodestar.streaming.upsert import committed_versions, read_latest, snapshot_path

ARM_STATE_SCHEMA = ("experiment_id BIGINT, arm INT, n_played BIGINT, reward_sum DOUBLE, "
                    "mean_reward DOUBLE")


def pull_stream(spark: SparkSession, source: str, batch_bytes: int = 16 << 30) -> DataFrame:
    """Pull-log files read as a stream, many to a micro-batch."""
    return (spark.readStream.schema(PULL_LOG)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(source))


def arm_totals(pulls: DataFrame, threshold: float = REWARD_THRESHOLD) -> DataFrame:
    """(experiment_id, arm, n_played, reward_sum) of distinct pulls with a known outcome."""
    return (pulls.select("experiment_id", "arm", binary_reward(F.col("outcome"), threshold).alias("reward"))
            .groupBy("experiment_id", "arm")
            .agg(F.count(F.lit(1)).alias("n_played"), F.sum("reward").alias("reward_sum")))


def fold_pulls(out_dir: str, threshold: float = REWARD_THRESHOLD) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a batch's new pulls to the totals in ``out_dir/arm_state``."""
    accepted_dir, state_dir = f"{out_dir}/accepted", f"{out_dir}/arm_state"

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pulls = batch.where(F.col("outcome").isNotNull()).withColumn("day", F.to_date("logged_at"))
        (pulls.select("event_id", "day", F.lit(batch_id).cast("long").alias("batch"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(accepted_dir))
        pulls = pulls.dropDuplicates(["event_id"])
        earlier = [v for v in committed_versions(spark, state_dir) if v < batch_id]
        if earlier:
            day = F.coalesce(F.col("day").cast("string"), F.lit("none"))  # as folders name it; "none" is without a time
            accepted = (spark.read.schema("event_id BIGINT, day STRING, batch BIGINT").parquet(accepted_dir)
                        .withColumn("day", day))
            days = [r.day for r in accepted.where(F.col("batch") == batch_id).select("day").distinct().collect()]
            known = accepted.where(F.col("day").isin(days) & (F.col("batch") < batch_id))
            pulls = pulls.withColumn("day", day).join(known.select("day", "event_id"), ["day", "event_id"], "left_anti")
        totals = arm_totals(pulls, threshold)
        if earlier:
            before = spark.read.schema(ARM_STATE_SCHEMA).parquet(snapshot_path(state_dir, earlier[-1]))
            totals = (totals.unionByName(before.select(totals.columns)).groupBy("experiment_id", "arm")
                      .agg(F.sum("n_played").alias("n_played"), F.sum("reward_sum").alias("reward_sum")))
        (totals.withColumn("mean_reward", F.col("reward_sum") / F.col("n_played"))
         .write.mode("overwrite").parquet(snapshot_path(state_dir, batch_id)))

    return fold


def run_arm_stats_stream(spark: SparkSession, source: str, out_dir: str,
                         batch_bytes: int = 16 << 30) -> DataFrame:
    """Fold every pull-log file now available at ``source`` into ``out_dir/arm_state``.

    The checkpoint lives in ``out_dir/_checkpoints/arm_state``; running again
    resumes after the last committed file. Returns the state table.
    """
    query = (pull_stream(spark, source, batch_bytes)
             .writeStream.foreachBatch(fold_pulls(out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/arm_state")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest(spark, f"{out_dir}/arm_state", ARM_STATE_SCHEMA)
