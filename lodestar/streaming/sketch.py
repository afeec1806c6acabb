"""The count-min sketch maintained over a stream of feed files.

Feed files (parquet with the feed-line schema) are picked up from a landing
path, oldest first, a bounded number per micro-batch. Each batch's lines are
validated: invalid ones go to a quarantine sink, valid items are expanded to
their cells and counted by a streaming aggregation whose state holds at most
rows x width cells. The totals of touched cells are upserted into the sketch
table, and a checkpoint makes a restart resume after the last committed file
without counting any file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodestar.operators import sketch as sk
from lodestar.sources import feed
from lodestar.sources.tables import STREAM_LINES
from lodestar.streaming.upsert import read_latest, upsert_into

SKETCH_SCHEMA = "row INT, bucket INT, count BIGINT"


def feed_stream(spark: SparkSession, source: str, batch_bytes: int = 16 << 30) -> DataFrame:
    """Feed lines read as a stream, many files to a micro-batch, oldest first."""
    return (spark.readStream.schema(STREAM_LINES)
            .option("maxBytesPerTrigger", batch_bytes)
            .option("latestFirst", "false")
            .parquet(source))


def sketch_stream(items: DataFrame, spec: sk.SketchSpec = sk.DEFAULT_SPEC) -> DataFrame:
    """Streaming (row, bucket, count) of a stream of ``item`` rows."""
    return sk.sketch_build(items, spec)


def run_sketch_stream(spark: SparkSession, source: str, out_dir: str,
                      spec: sk.SketchSpec = sk.DEFAULT_SPEC,
                      batch_bytes: int = 16 << 30) -> DataFrame:
    """Ingest every file now available at ``source`` and return the sketch table.

    Writes ``out_dir/sketch`` (upserted snapshots), ``out_dir/quarantine``
    (invalid lines with file name and line number) and the two checkpoints
    under ``out_dir/_checkpoints``. Running it again resumes where it stopped.
    """
    parsed = feed.with_items(feed_stream(spark, source, batch_bytes))
    quarantine = (parsed.where(F.col("item").isNull()).select("file_name", "line_no", "line")
                  .writeStream.format("parquet")
                  .option("path", f"{out_dir}/quarantine")
                  .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine")
                  .trigger(availableNow=True).start())
    cells = sketch_stream(parsed.where(F.col("item").isNotNull()).select("item"), spec)
    sketch = (cells.writeStream.outputMode("update")
              .foreachBatch(upsert_into(f"{out_dir}/sketch", ["row", "bucket"]))
              .option("checkpointLocation", f"{out_dir}/_checkpoints/sketch")
              .trigger(availableNow=True).start())
    quarantine.awaitTermination()
    sketch.awaitTermination()
    return read_latest(spark, f"{out_dir}/sketch", SKETCH_SCHEMA)
