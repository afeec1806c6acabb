"""Declared schemas and readers of the input tables.

Every reader takes the folder that holds the tables and reads
``<folder>/<table>.parquet`` with a declared schema, so a file with a drifting
schema fails at read time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FRIEND_ARCS = "user_id BIGINT, friend_id BIGINT, friend_list ARRAY<BIGINT>"
STREAM_LINES = "file_name STRING, line_no INT, line STRING, written_at TIMESTAMP"
WATCH_MATRIX = "viewer_id BIGINT, watched ARRAY<TINYINT>"
HOLDOUT_VIEWS = "viewer_id BIGINT, show_id BIGINT, recorded_at TIMESTAMP"
SHOWS = ("show_id BIGINT, title STRING, genre STRING, first_aired_year INT, "
         "synopsis STRING")
EXPERIMENTS = ("experiment_id BIGINT, policy STRING, n_arms INT, ucb_alpha DOUBLE, "
               "started_at TIMESTAMP, title STRING")
EXPERIMENT_ARMS = "experiment_id BIGINT, arm INT, label STRING"
PULL_LOG = ("event_id BIGINT, experiment_id BIGINT, step BIGINT, arm INT, "
            "outcome DOUBLE, logged_at TIMESTAMP")

SCHEMAS = {
    "friend_arcs": FRIEND_ARCS,
    "stream_lines": STREAM_LINES,
    "watch_matrix": WATCH_MATRIX,
    "holdout_views": HOLDOUT_VIEWS,
    "shows": SHOWS,
    "experiments": EXPERIMENTS,
    "experiment_arms": EXPERIMENT_ARMS,
    "pull_log": PULL_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_files(spark: SparkSession, name: str, paths: list[str],
               glob: str | None = None) -> DataFrame:
    """Read a list of parquet files or folders as table ``name``.

    ``glob`` keeps only the files whose name matches, the way an export folder
    that also holds other files is read.
    """
    reader = spark.read.schema(SCHEMAS[name])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(*paths)


def table_stream_path(data_dir: str, name: str) -> str:
    """A path that a file stream source can read for table ``name`` of ``data_dir``.

    A stream source lists a folder or a glob; a table stored as one parquet
    file is matched by a one-character class, which names exactly that file
    (or folder) and nothing else in ``data_dir``.
    """
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
