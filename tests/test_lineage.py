"""What materialized tables leave behind."""

import time

from pyspark.sql import functions as F

from lodestar.functions.lineage import materialize, materialize_partitioned


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}


def test_no_shuffle_files_stay_after_a_checkpoint(spark):
    before = shuffle_files(spark)
    table = materialize(spark.range(10_000).groupBy((F.col("id") % 1000).alias("k")).count())
    table = materialize_partitioned(table, 3, "k")
    until = time.time() + 20  # files go in the background
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert tuple(table.agg(F.count("*"), F.sum("count")).first()) == (1000, 10_000)
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
