"""The sum of all powers of a matrix, in blocks that Spark joins and NumPy multiplies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import materialize

SIDE = 256  # rows and columns of a block
_BLOCK = pa.schema([("part", pa.string()), ("row", pa.int64()), ("col", pa.int64()), ("block", pa.binary()),
                    ("change", pa.float64())])
_BLOCK_SQL = "part string, row bigint, col bigint, block binary, change double"


def _blocks(entries: DataFrame, part: str) -> DataFrame:
    """Distinct cells (row, col, value) as dense blocks."""
    def pack(key: tuple, cells: pa.Table) -> pa.Table:
        dense = np.zeros((SIDE, SIDE))
        dense[cells["r"].to_numpy(), cells["c"].to_numpy()] = cells["value"].to_numpy()
        return pa.table([[part], [key[0].as_py()], [key[1].as_py()], [dense.tobytes()], [1.0]], schema=_BLOCK)

    return (entries.select(F.floor(F.col("row") / SIDE).alias("_row"), F.floor(F.col("col") / SIDE).alias("_col"),
                           F.pmod("row", F.lit(SIDE)).alias("r"), F.pmod("col", F.lit(SIDE)).alias("c"), "value")
            .groupBy("_row", "_col").applyInArrow(pack, _BLOCK_SQL))


def _add(key: tuple, blocks: pa.Table) -> pa.Table:
    """The sum of blocks of one place, and the largest share of a cell that is not in the ``old`` one."""
    total, old = np.zeros(SIDE * SIDE), np.zeros(SIDE * SIDE)
    for block, is_old in zip(blocks["block"], blocks["old"].to_pylist()):
        values = np.frombuffer(block.as_buffer())
        total += values
        if is_old:
            old = values
    filled = total > 0
    change = float(((total - old)[filled] / total[filled]).max(initial=0.0))
    return pa.table([*[[k.as_py()] for k in key], [total.tobytes()], [change]], schema=_BLOCK)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, col, block in zip(*(batch.column(c) for c in ("row", "col", "block"))):
            dense = np.frombuffer(block.as_buffer()).reshape(SIDE, SIDE)
            r, c = np.nonzero(dense)
            yield pa.RecordBatch.from_arrays([pa.array(r + row.as_py() * SIDE), pa.array(c + col.as_py() * SIDE),
                                              pa.array(dense[r, c])], names=["row", "col", "value"])


def sum_of_powers(entries: DataFrame, rtol: float = 1e-10) -> DataFrame:
    """Cells (row, col, value) of I + A + A^2 + ... for a matrix A of cells without negative values.

    Rows and columns must be numbered closely, since blocks are dense, and the
    powers of A must shrink. Each round doubles the number of powers summed, by
    one multiplication of the sum and of the last power with that power. It
    ends when no cell grows by more than ``rtol`` of its value, so a cell that
    only a long walk reaches is found too.
    """
    @F.arrow_udf("binary")
    def product(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([(np.frombuffer(a.as_buffer()).reshape(SIDE, SIDE)
                          @ np.frombuffer(b.as_buffer()).reshape(SIDE, SIDE)).tobytes() for a, b in zip(left, right)],
                        pa.binary())

    ids = entries.select(F.col("row").alias("id")).union(entries.select(F.col("col").alias("id"))).distinct()
    identity = ids.select(F.col("id").alias("row"), F.col("id").alias("col"), F.lit(1.0).alias("value"))
    state = materialize(_blocks(entries, "power").unionByName(_blocks(identity, "sum")))
    while True:
        power = state.where("part = 'power'").select(F.col("row").alias("col"), F.col("col").alias("_to"),
                                                     F.col("block").alias("_by"))
        products = state.join(power, "col").select("part", "row", F.col("_to").alias("col"),
                                                   product("block", "_by").alias("block"), F.lit(False).alias("old"))
        old = state.where("part = 'sum'").select("part", "row", "col", "block", F.lit(True).alias("old"))
        state = materialize(products.unionByName(old).groupBy("part", "row", "col").applyInArrow(_add, _BLOCK_SQL))
        if (state.where("part = 'sum'").agg(F.max("change")).first()[0] or 0.0) <= rtol:
            return state.where("part = 'sum'").mapInArrow(_cells, "row bigint, col bigint, value double")
