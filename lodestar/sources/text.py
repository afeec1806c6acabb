"""Raw text inputs: gzip feed files and headerless count files.

The feed arrives as many gzip files of one item per line. Gzip cannot be
split, so Spark reads each file whole and in order in a single task; a line's
number is its row id minus the first row id of its file, which needs one
offset per file rather than a window over every line. The result has the
shape of the ``stream_lines`` table (file_name, line_no, line), so every feed
query runs on it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodestar.functions.lineage import broadcast_if_small, materialize

COUNTS_SCHEMA = "item BIGINT, true_count BIGINT"
MAX_BROADCAST_FILES = 1_000_000


def read_feed_files(spark: SparkSession, path: str, glob: str = "*.gz") -> DataFrame:
    """(file_name, line_no, line) for every line of the gzip files under ``path``.

    ``glob`` filters file names; it must select gzip files, whose lines keep
    their order because no file is split. ``file_name`` is the base name;
    offsets are kept per full path, so equal names in different folders
    are numbered apart.
    The per-file offsets (one row per file) are computed in a first pass and
    broadcast when a count bounds them, so the lines are never shuffled.
    """
    if not glob.endswith(".gz"):
        raise ValueError("line numbers need unsplittable gzip files; use a glob ending in .gz")
    lines = (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .text(path)
             .select(F.col("_metadata.file_path").alias("_path"),
                     F.col("_metadata.file_name").alias("file_name"),
                     F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    firsts = materialize(lines.groupBy("_path").agg(F.min("_id").alias("_first")))
    return (lines.join(broadcast_if_small(firsts, MAX_BROADCAST_FILES), "_path")
            .select("file_name", (F.col("_id") - F.col("_first") + 1).alias("line_no"), "line"))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """(item, true_count) from headerless tab-separated files of two integers.

    Spaces around either number are ignored; rows that are not two integers
    come back with nulls and can be set aside by the caller.
    """
    return (spark.read.option("sep", "\t").option("header", "false")
            .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
            .schema(COUNTS_SCHEMA).csv(path))
