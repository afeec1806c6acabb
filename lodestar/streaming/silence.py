"""Alerts for experiments that stopped receiving pulls, kept current while the pull log streams in.

The state of an experiment is its runs: stretches of time in which no two
neighbouring pulls are more than a day apart. A late pull can lengthen a run or
join two, which corrects the alert between them, and a repeated delivery changes
nothing. Each batch writes the runs and the alerts under its own number, so a
batch that runs again after a stop replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lodestar.sources.tables import PULL_LOG
from lodestar.streaming.upsert import committed_versions, read_latest, snapshot_path

SILENCE = "INTERVAL '24' HOUR"
RUNS_SCHEMA = "experiment_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ"
ALERTS_SCHEMA = "experiment_id BIGINT, silent_since TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ"


def pull_runs(pulls: DataFrame) -> DataFrame:
    """Runs of ``pulls(experiment_id, logged_at)``; first each calendar day's pulls become one."""
    days = pulls.where("logged_at IS NOT NULL").groupBy("experiment_id", F.to_date("logged_at").alias("day")).agg(
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
    return join_runs(days)


def join_runs(runs: DataFrame) -> DataFrame:
    """(experiment_id, first_at, last_at) with runs that overlap or are at most a day apart joined."""
    order = Window.partitionBy("experiment_id").orderBy("first_at", "last_at")
    before = F.max("last_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (runs.withColumn("before", before)
            .withColumn("nth", F.count_if(F.expr(f"before IS NULL OR first_at > before + {SILENCE}")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("experiment_id", "nth").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")).drop("nth"))


def silence_alerts(runs: DataFrame) -> DataFrame:
    """(experiment_id, silent_since, resumed_at): the time after each run, if it is more than a day.

    ``resumed_at`` is null while the silence lasts, measured by the latest pull of any experiment.
    """
    latest = runs.agg(F.max("last_at")).scalar()
    following = F.lead("first_at").over(Window.partitionBy("experiment_id").orderBy("first_at"))
    return (runs.select("experiment_id", F.col("last_at").alias("silent_since"), following.alias("resumed_at"), latest.alias("latest"))
            .where(f"resumed_at IS NOT NULL OR latest > silent_since + {SILENCE}").drop("latest"))


def fold_runs(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a batch of pulls to ``runs`` and writes ``alerts`` anew, both under ``out_dir``."""
    runs_dir, alerts_dir = f"{out_dir}/runs", f"{out_dir}/alerts"

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark, runs = batch.sparkSession, pull_runs(batch)
        earlier = [v for v in committed_versions(spark, runs_dir) if v < batch_id]
        if earlier:
            runs = join_runs(runs.unionByName(spark.read.schema(RUNS_SCHEMA).parquet(snapshot_path(runs_dir, earlier[-1]))))
        runs.write.mode("overwrite").parquet(snapshot_path(runs_dir, batch_id))
        stored = spark.read.schema(RUNS_SCHEMA).parquet(snapshot_path(runs_dir, batch_id))
        silence_alerts(stored).write.mode("overwrite").parquet(snapshot_path(alerts_dir, batch_id))

    return fold


def run_silence_stream(spark: SparkSession, source: str, out_dir: str, batch_bytes: int = 16 << 30) -> DataFrame:
    """Take in every pull-log file now available at ``source`` and return the alerts as they stand.

    The checkpoint in ``out_dir/_checkpoints/silence`` makes another run resume after the last file.
    """
    pulls = (spark.readStream.schema(PULL_LOG.replace("TIMESTAMP", "TIMESTAMP_NTZ"))
             .option("maxBytesPerTrigger", batch_bytes).parquet(source).select("experiment_id", "logged_at"))
    query = (pulls.writeStream.foreachBatch(fold_runs(out_dir))
             .option("checkpointLocation", f"{out_dir}/_checkpoints/silence").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_latest(spark, f"{out_dir}/alerts", ALERTS_SCHEMA)
