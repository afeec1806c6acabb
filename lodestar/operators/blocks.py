"""A graph dealt to blocks of vertices that exchange one array each in every round.

For jobs that pass numbers along all arcs many times. What a block sends to
another one, and in which order, is settled once, so that a message holds nothing
but numbers: no ids, and a vertex once however many arcs lead from it into the
other block. Spark shuffles the messages; NumPy adds them up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import materialize_partitioned

ARCS_PER_BLOCK = 4_000_000
MESSAGES = pa.schema([("block", pa.int32()), ("sender", pa.int32()), ("numbers", pa.binary())])
MESSAGES_SQL = "block int, sender int, numbers binary"
LAYOUT = ("block", "ids", "target", "slot", "weight", "sent", "sizes")
LAYOUT_SQL = "block int, " + ", ".join(f"{name} binary" for name in LAYOUT[1:])


def _first_of_runs(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])


def block_of(vertex: str, blocks: int):
    """The block of a vertex."""
    return F.pmod(F.xxhash64(vertex), F.lit(blocks)).cast("int")


def block_count(arcs: DataFrame) -> int:
    """As many blocks as tasks run at once, and more if they would get too large."""
    return max(arcs.sparkSession.sparkContext.defaultParallelism, -(-arcs.count() // ARCS_PER_BLOCK))


def lay_out(arcs: DataFrame, ids: DataFrame, blocks: int) -> DataFrame:
    """One row per block of the graph with ``arcs(src, dst, weight)`` and the vertices ``ids(id)``.

    ``ids`` of the block in ascending order; for each arc into it the place of its
    ``target`` among them, its ``weight``, and the ``slot`` of its source among the
    numbers received; and the places of the vertices ``sent`` to each block, with ``sizes``.
    """
    def plan(key: tuple, rows: pa.Table) -> pa.Table:
        own = key[0].as_py()
        src, dst, weight, a, b = (rows[c].to_numpy() for c in ("src", "dst", "weight", "a", "b"))
        into, out = b == own, a == own
        ids = np.unique(np.concatenate([src[out], dst[into]]))
        into = np.flatnonzero(into)[np.lexsort((src[b == own], a[b == own]))]
        out = np.flatnonzero(out)[np.lexsort((src[a == own], b[a == own]))]
        sent = out[_first_of_runs(src[out]) | _first_of_runs(b[out])]
        columns = (ids, np.searchsorted(ids, dst[into]).astype(np.int32),
                   (np.cumsum(_first_of_runs(src[into])) - 1).astype(np.int32), weight[into],
                   np.searchsorted(ids, src[sent]).astype(np.int32), np.bincount(b[sent], minlength=blocks))
        return pa.table([pa.array([own], pa.int32()), *[pa.array([c.tobytes()], pa.binary()) for c in columns]],
                        names=list(LAYOUT))

    alone = ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("weight"))
    ends = (arcs.select("src", "dst", F.col("weight").cast("double")).unionByName(alone)
            .select("src", "dst", "weight", block_of("src", blocks).alias("a"), block_of("dst", blocks).alias("b")))
    dealt = ends.select("*", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    parts = int(arcs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize_partitioned(dealt.groupBy("block").applyInArrow(plan, LAYOUT_SQL), parts, "block")


def array_of(row: pa.Table, column: str, dtype: type) -> np.ndarray:
    """The array in a binary column of a table of one row."""
    return np.frombuffer(row[column][0].as_buffer(), dtype)


def send(row: pa.Table, values: np.ndarray) -> pa.Table:
    """Messages with the ``values`` (one row per number of a vertex) of a block: all to itself, to others what they need."""
    own, sizes = row["block"][0].as_py(), array_of(row, "sizes", np.int64)
    places = np.split(array_of(row, "sent", np.int32), np.cumsum(sizes)[:-1])
    to = [b for b in np.flatnonzero(sizes) if b != own]
    return pa.table([pa.array([own, *to], pa.int32()), pa.array([own] * (len(to) + 1), pa.int32()),
                     pa.array([values.tobytes(), *[values[:, places[b]].tobytes() for b in to]], pa.binary())], schema=MESSAGES)


def receive(row: pa.Table, messages: pa.Table, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """The block's own values, and those of the vertices with arcs into it, by slot."""
    own, n = row["block"][0].as_py(), len(array_of(row, "ids", np.int64))
    by_sender = dict(zip(messages["sender"].to_pylist(), messages["numbers"]))
    values = np.frombuffer(by_sender[own].as_buffer(), dtype)
    values = values.reshape(len(values) // n, n)
    sizes = array_of(row, "sizes", np.int64)
    start = sizes[:own].sum()
    kept = array_of(row, "sent", np.int32)[start:start + sizes[own]]
    parts = [values[:, kept] if b == own else np.frombuffer(by_sender[b].as_buffer(), dtype).reshape(len(values), -1)
             for b in sorted(by_sender)]
    return values, np.concatenate(parts, axis=1)
