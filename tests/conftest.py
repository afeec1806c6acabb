"""Shared fixtures: one local Spark session and SQL comparison helpers.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 data
folders; ``odd`` beside them holds a copy with nulls and repeats.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from lodestar.session import build_session

TABLES = ("friend_arcs", "stream_lines", "watch_matrix", "holdout_views", "shows",
          "experiments", "experiment_arms", "pull_log")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            spark__ui__showConsoleProgress="false")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lodestar-tests-"))
    yield session
    session.stop()


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def _close(a, b, rel=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) and math.isnan(b):
            return True
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_close(got, expected, rel=1e-9) -> bool:
    got = sorted((tuple(r) for r in got), key=repr)
    expected = sorted((tuple(r) for r in expected), key=repr)
    if len(got) != len(expected):
        return False
    return all(len(g) == len(e) and all(_close(x, y, rel) for x, y in zip(g, e))
               for g, e in zip(got, expected))


def sql_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).fetchall()


def assert_matches_sql(df, folder: str, sql: str, rel: float = 1e-9) -> None:
    got = df.collect()
    expected = sql_rows(folder, sql)
    assert len(got) == len(expected)
    assert rows_close(got, expected, rel)
