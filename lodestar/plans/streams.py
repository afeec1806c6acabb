"""Streaming queries: the feed sketch and arm statistics kept current as files arrive.

Each query reads its table through a file stream source, runs until every
available file is processed, and returns the final upserted table. The
output folder holds the checkpoints, so calling a job again with the same
``out_dir`` resumes instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodestar.operators import bandits as bd
from lodestar.operators import sketch as sk
from lodestar.session import scratch_folder
from lodestar.sources import feed
from lodestar.sources.tables import read_table, table_stream_path
from lodestar.streaming import arms as sa
from lodestar.streaming import daily as sd
from lodestar.streaming import silence as sl
from lodestar.streaming import sketch as ss


SILENCES_SQL = """
WITH p AS (SELECT DISTINCT experiment_id, logged_at FROM pull_log),
g AS (SELECT experiment_id, logged_at AS silent_since,
             lead(logged_at) OVER (PARTITION BY experiment_id ORDER BY logged_at) AS resumed_at FROM p)
SELECT experiment_id, silent_since, resumed_at FROM g
WHERE coalesce(resumed_at, (SELECT max(logged_at) FROM pull_log)) > silent_since + INTERVAL 24 HOUR
"""


def sketch_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The count-min sketch of the feed, maintained by a stream over its files."""
    out = out_dir or scratch_folder(spark, "sketch_stream")
    return ss.run_sketch_stream(spark, table_stream_path(data_dir, "stream_lines"), out)


def streaming_sketch_job(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Stream the feed into a persistent sketch, then probe every distinct item.

    Written under ``out_dir``: ``sketch`` snapshots, ``quarantine`` and the
    checkpoints. Returns (item, estimate) for every distinct valid item.
    """
    out = out_dir or scratch_folder(spark, "streaming_sketch")
    sketch = ss.run_sketch_stream(spark, table_stream_path(data_dir, "stream_lines"), out)
    keys = feed.valid_items(read_table(spark, data_dir, "stream_lines")).select("item").distinct()
    return sk.sketch_estimate(sketch, keys)


def arm_stats_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pull count, reward sum and mean of every arm, kept by a stream over the pull log.

    Written under ``out_dir``: the ``arm_state`` snapshots and the checkpoint.
    Configured arms that were never pulled are added with zeros.
    """
    out = out_dir or scratch_folder(spark, "arm_stats_stream")
    state = sa.run_arm_stats_stream(spark, table_stream_path(data_dir, "pull_log"), out)
    configured = read_table(spark, data_dir, "experiment_arms")
    arms = bd.experiment_arms(state.select(bd.EXP, "arm"), configured)
    return (arms.join(state, [bd.EXP, "arm"], "left")
            .select(bd.EXP, "arm",
                    F.coalesce("n_played", F.lit(0)).cast("long").alias("n_played"),
                    F.coalesce("reward_sum", F.lit(0.0)).alias("reward_sum"),
                    F.coalesce("mean_reward", F.lit(0.0)).alias("mean_reward")))


def arm_stats_streaming_job(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """The streamed arm statistics, also written as the table ``arm_stats`` under ``out_dir``."""
    out = out_dir or scratch_folder(spark, "arm_stats_streaming")
    arm_stats_stream(spark, data_dir, out).write.mode("overwrite").parquet(f"{out}/arm_stats")
    return spark.read.parquet(f"{out}/arm_stats")


def daily_top_items_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten most frequent items of every feed day, corrected as late files land."""
    out = out_dir or scratch_folder(spark, "daily_top_items")
    return sd.run_daily_top(spark, table_stream_path(data_dir, "stream_lines"), out)


def silent_experiments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every silence of more than 24 hours in an experiment's pulls, open ones included."""
    out = out_dir or scratch_folder(spark, "silent_experiments")
    return sl.run_silence_stream(spark, table_stream_path(data_dir, "pull_log"), out)
