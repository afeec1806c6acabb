"""A Merkle manifest: one root hash for a dataset and a short proof for each of its rows.

Each row is a leaf. The leaves of a group (a language, say) stand in the order of
their ids and are hashed in pairs, level by level, to the group's hash; the
groups' hashes are hashed in the same way to the root.

Nothing sorts the rows to find out where their leaves stand. The ids of a group
are merged into a bitmap, of which only the 64-bit words with a bit set are
kept, and a directory holds the number of bits before each word. A row's place
is the directory's number plus the bits before its own in its word. The levels
are then reduced ten at a time: a run of 1,024 places is an array whose slots
the hashes fill by place.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from lodestar.functions.lineage import broadcast_if_small, materialize
from lodestar.functions.ordering import global_rank, running_totals
from lodestar.session import ship_package

BITS = 10  # levels that are reduced at once
MAX_BROADCAST_GROUPS = 1_000_000
_NO_ID = -(1 << 62)  # below the bitmap word of any id
_STEPS = ArrayType(StructType().add("left", StringType()).add("right", StringType()))
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def row_hash(*columns: Column) -> Column:
    """SHA-256 (hex) of the values in order: '-' for a null, else its length in UTF-8 bytes, ':' and the value as text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf hash and a path of siblings lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_hash(path: Column) -> Column:
    """SHA-256 (hex) of all siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _mask_below(bit: str) -> Column:
    return F.expr(f"~shiftleft(-1L, {bit})")


def with_places(leaves: DataFrame) -> DataFrame:
    """``leaves(_tree, _id, leaf, ...)`` with ``_at``, the place of each row in its tree from 0, and ``_size`` of the tree.

    Rows go by id, null first; rows with one id go by their hash.
    """
    keyed = leaves.withColumns({"_word": F.coalesce(F.shiftright("_id", 6), F.lit(_NO_ID)),
                                "_bit": F.coalesce(F.col("_id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int")})
    words = materialize(keyed.groupBy("_tree", "_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"),
                                                            F.count(F.lit(1)).alias("n")))
    low, high = words.where(F.col("_word") > _NO_ID).agg(F.min("_word"), F.max("_word")).first()
    block = max(1 << 16, ((high or 0) - (low or 0)) // 1_000_000 + 1)  # at most a million blocks, however wide the ids spread
    sizes = broadcast_if_small(words.groupBy("_tree").agg(F.sum("n").alias("_size")), MAX_BROADCAST_GROUPS)
    directory = (running_totals(words, ["_tree"], "_word", ["n"], count_col="_nth", block_size=block)
                 .select("_tree", "_word", "_bits", "n", (F.col("n_cum") - F.col("n")).alias("_before")).join(sizes, "_tree"))
    found = keyed.join(directory, ["_tree", "_word"])
    repeated = F.col("n") > F.bit_count("_bits")
    place = F.col("_before") + F.bit_count(F.col("_bits").bitwiseAND(_mask_below("_bit")))
    placed = found.where(~repeated).withColumn("_at", place)
    if not words.where(repeated).isEmpty():
        order = Window.partitionBy("_tree", "_word").orderBy(F.asc_nulls_first("_id"), "leaf")
        placed = placed.unionByName(found.where(repeated).withColumn("_at", F.col("_before") + F.row_number().over(order) - 1))
    return placed.select(*leaves.columns, F.col("_at").cast("long").alias("_at"), "_size")


def _reduce(kind: StructType) -> tuple[Callable[[pa.Table], pa.Table], StructType]:
    """A function for one run of up to 1,024 places: adds each node's ``_path`` inside the run, and the run's ``_top`` to its first node."""
    result = StructType([*kind.fields]).add("_path", _STEPS).add("_top", StringType())

    def run(table: pa.Table) -> pa.Table:
        at = table["_at"].to_numpy() & (2**BITS - 1)
        levels = min(BITS, int(table["_levels"][0].as_py()))
        slots = np.empty(len(at), object)
        slots[at] = table["node"].to_pylist()
        nodes, seen, left, right = slots.tolist(), [""], [], []
        for level in range(levels):
            own = at >> level
            is_right = (own & 1).astype(bool)
            left.append(np.where(is_right, own - 1 + len(seen), 0))
            right.append(np.where(~is_right & (own + 1 < len(nodes)), own + 1 + len(seen), 0))
            seen += nodes
            nodes = [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        seen = pa.array(seen, pa.string())
        flat = [seen.take(pa.array(np.array(side, np.int64).reshape(levels, len(at)).T.ravel())) for side in (left, right)]
        path = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * levels, pa.int32()),
                                        pa.StructArray.from_arrays(flat, fields=list(_STEP)))
        return (table.append_column("_path", path)
                .append_column("_top", pa.array([nodes[0] if i == 0 else None for i in at.tolist()], pa.string())))

    return run, result


def _climb(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The stages of the reduction of ``nodes(_tree, _at, _levels, node, ...)``; the last one has one run for each tree."""
    stages = []
    while True:
        run, kind = _reduce(nodes.schema)
        stages.append(materialize(nodes.groupBy("_tree", F.shiftright("_at", BITS)).applyInArrow(run, kind)))
        levels -= BITS
        if levels <= 0:
            return stages
        nodes = stages[-1].where(F.col("_top").isNotNull()).select(
            "_tree", F.shiftright("_at", BITS).alias("_at"), F.greatest(F.col("_levels") - BITS, F.lit(0)).alias("_levels"),
            F.col("_top").alias("node"))


def _with_levels(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Adds ``_levels``, how often the ``_size`` nodes of a tree are halved until one is left; also their largest number."""
    exact = F.when(F.col("_size") > 1, F.length(F.bin(F.col("_size") - 1))).otherwise(0)
    leveled = nodes.withColumn("_levels", exact.cast("int")).drop("_size")
    return leveled, leveled.agg(F.max("_levels")).first()[0] or 0


def build_manifest(leaves: DataFrame, id_column: str = "doc_id", group_column: str = "lang") -> DataFrame:
    """``leaves`` with the ``subroot`` of each row's group, the ``root`` and the ``path`` of siblings between leaf and root.

    ``leaves`` has an id (a whole number), a group (text) and ``leaf``, see
    ``row_hash``; its other columns travel along, so select only those that are
    needed. A node without a partner at its level is hashed alone. Groups stand in the
    order of their UTF-8 bytes, the null group first. Each step of a path
    has the sibling in ``left`` or ``right`` and '' on the other side, or on both
    where there is none. Rows with equal ids are leaves of their own, ordered by hash;
    a null id comes first. Without rows the result is empty.
    """
    ship_package(leaves.sparkSession)
    names = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    tree = F.coalesce(F.concat(F.lit("="), group_column), F.lit(""))
    rows = materialize(leaves.select(tree.alias("_tree"), F.col(id_column).alias("_id"), "leaf", F.struct(*names).alias("_row")))
    placed, levels = _with_levels(materialize(with_places(rows)))
    stages = _climb(placed.select("_tree", "_at", "_levels", F.col("leaf").alias("node"), "_row"), levels)

    tops = stages[-1].where(F.col("_top").isNotNull()).select("_tree", F.col("_top").alias("node"))
    ordered = materialize(global_rank(tops, [F.col("_tree")]))
    crown, levels = _with_levels(ordered.select(F.lit("").alias("_tree"), (F.col("rank") - 1).alias("_at"), "node",
                                                F.col("_tree").alias("_own"), F.lit(ordered.count()).alias("_size")))
    above = _join_up(_climb(crown, levels), None)
    above = above.select(F.col("_own").alias("_tree"), F.lit(0).cast("long").alias("_run"), F.col("node").alias("subroot"), "root", "_path")
    return _join_up(stages, above).select("_row.*", "subroot", "root", F.col("_path").alias("path"))


def _join_up(stages: list[DataFrame], above: DataFrame | None) -> DataFrame:
    """The first stage with whole paths: each stage's own steps followed by those of the run that it belongs to."""
    for stage in reversed(stages):
        if above is None:
            tops = stage.where(F.col("_top").isNotNull()).select("_tree", F.shiftright("_at", BITS).alias("_run"), F.col("_top").alias("root"))
            joined = stage.withColumn("_run", F.shiftright("_at", BITS)).join(tops, ["_tree", "_run"])
        else:
            higher = above.withColumnRenamed("_path", "_higher")
            joined = (stage.withColumn("_run", F.shiftright("_at", BITS)).join(higher, ["_tree", "_run"])
                      .withColumn("_path", F.concat("_path", "_higher")).drop("_higher"))
        extra = [c for c in joined.columns if c in ("subroot", "root")]
        above = joined.select("_tree", F.col("_at").alias("_run"), *extra, "_path")
    return joined
