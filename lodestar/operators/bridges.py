"""Bridges: edges whose loss splits a component, and how many vertices each cuts off.

A spanning forest is grown by letting every part of it choose one edge that
leaves it. Only forest edges can be bridges. Every other edge closes a cycle; it
gets a random 128-bit label, which both its ends carry. Removing a forest edge
splits its tree, and the labels on one side cancel out under XOR unless an edge
other than the removed one leaves that side. So the edge is a bridge if nothing
is left (a chance of 2^-128 of being wrong).

The side of an edge is a stretch of a walk round its tree that uses every edge
once in each direction. Where an arc stands in the walk, and what lies behind it,
is found by doubling: each arc learns from the arc it points to and then points
twice as far. Long walks are shortened before, so that the work of all rounds
together grows with the number of arcs. All steps are logarithmic in the number of
vertices, also on long paths, and no join meets a vertex's whole neighbourhood in
one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from lodestar.functions.lineage import broadcast_if_small, materialize, written
from lodestar.functions.ordering import global_rank
from lodestar.operators.graph import edge_ends

MAX_BROADCAST_TREES = 1_000_000
LINKS_AT_ONCE = 500_000
_LABELS = ("x1", "x2")


def _heads(choices: DataFrame) -> DataFrame:
    """(part, head): where following ``choices(part, to)`` ends; of two parts that chose each other the smaller is a head."""
    back = choices.select(F.col("part").alias("to"), F.col("to").alias("back"))
    mutual = (F.col("back") == F.col("part")) & (F.col("part") < F.col("to"))
    heads = materialize(choices.join(back, "to").select("part", F.when(mutual, F.col("part")).otherwise(F.col("to")).alias("head")))
    while True:
        further = written(heads.join(heads.select(F.col("part").alias("head"), F.col("head").alias("next")), "head")
                              .select("part", F.col("next").alias("head"), (F.col("next") != F.col("head")).alias("moved")))
        heads = further.select("part", "head")
        if further.where("moved").isEmpty():
            return heads


def spanning_forest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges (src, dst) of a spanning forest, and the vertices (id) of each of its trees but one.

    In every round each part of the forest takes the edge with the smallest hash
    that leaves it, so the number of parts at least halves.
    """
    open_edges = materialize(edges.select("src", "dst", F.col("src").alias("a"), F.col("dst").alias("b")))
    chosen, joined = [], []
    while not open_edges.isEmpty():
        first = F.min(F.struct(F.xxhash64("src", "dst"), "src", "dst", "to"))
        ends = open_edges.select("src", "dst", F.col("a").alias("part"), F.col("b").alias("to")).unionByName(
            open_edges.select("src", "dst", F.col("b").alias("part"), F.col("a").alias("to")))
        choices = materialize(ends.groupBy("part").agg(first.alias("e")).select("part", "e.src", "e.dst", "e.to"))
        heads = _heads(choices.select("part", "to"))
        chosen.append(choices.select("src", "dst"))
        joined.append(heads.where("part != head").select(F.col("part").alias("id")))
        a, b = (heads.select(F.col("part").alias(c), F.col("head").alias(f"new_{c}")) for c in ("a", "b"))
        open_edges = written(open_edges.join(a, "a").join(b, "b").where("new_a != new_b")
                                 .select("src", "dst", F.col("new_a").alias("a"), F.col("new_b").alias("b")))
    if not chosen:
        return edges.select("src", "dst"), edges.select(F.col("src").alias("id"))
    return materialize(reduce(DataFrame.unionByName, chosen).distinct()), materialize(reduce(DataFrame.unionByName, joined))


def _walk(tree: DataFrame, joined: DataFrame, labels: DataFrame) -> DataFrame:
    """(at, next, src, dst, x1, x2): the arcs of a walk round each tree, both directions of each edge.

    After an arc into a vertex comes the arc out of it that follows the way back.
    ``joined`` has all vertices of a tree but one, where its walk starts.
    The label of a vertex stands on its first arc.
    """
    arcs = materialize(global_rank(edge_ends(tree).select(F.col("id").alias("src"), F.col("other").alias("dst")),
                                   [F.col("src"), F.col("dst")], "at"))
    turns = materialize(arcs.groupBy("src").agg(F.min("at").alias("first"), F.max("at").alias("last")))
    back = (arcs.join(turns.select(F.col("last").alias("at"), "first"), "at", "left")
            .select(F.col("src").alias("dst"), F.col("dst").alias("src"), F.coalesce("first", F.col("at") + 1).alias("next")))
    starts = turns.join(joined.select(F.col("id").alias("src")), "src", "left_anti").select(F.col("first").alias("next"), F.lit(True).alias("start"))
    marked = turns.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("first").alias("at"), *_LABELS)
    return (arcs.join(back, ["src", "dst"]).join(starts, "next", "left").join(marked, "at", "left").na.fill(0, list(_LABELS))
            .select("at", F.when(F.col("start").isNull(), F.col("next")).alias("next"), "src", "dst", *_LABELS))


def _look_ahead(seen: DataFrame, others: DataFrame, takes: Column) -> DataFrame:
    """``seen`` with the stretch of the arc among ``others`` that each arc points to added where ``takes`` holds, and that arc as ``taken``."""
    ahead = others.select(F.col("at").alias("next"), F.lit(True).alias("_found"), *[F.col(c).alias(f"_{c}") for c in ("next", "n", *_LABELS, "end")])
    takes = F.coalesce(F.col("_found") & takes, F.lit(False))
    return seen.join(ahead, "next", "left").select(
        "at", F.when(takes, F.col("_next")).otherwise(F.col("next")).alias("next"),
        F.when(takes, F.col("n") + F.col("_n")).otherwise(F.col("n")).alias("n"),
        *[F.when(takes, F.col(x).bitwiseXOR(F.col(f"_{x}"))).otherwise(F.col(x)).alias(x) for x in _LABELS],
        F.when(takes, F.col("_end")).otherwise(F.col("end")).alias("end"), F.when(takes, F.col("next")).alias("taken"))


def _to_the_end(arcs: DataFrame, links_at_once: int) -> DataFrame:
    """(at, n, x1, x2, end): the number of arcs and the labels from each arc to the end of its walk, and which arc that end is.

    Doubling reads every arc in each round. So while more than ``links_at_once`` arcs
    point to another, about a third of them is taken out first: an arc whose hash is
    above those of its neighbours joins the one before it. These are filled in at the end.
    """
    seen = arcs.select("at", "next", F.lit(1).cast("long").alias("n"), *_LABELS, F.col("at").alias("end"))
    out = []
    while seen.where("next IS NOT NULL").count() > links_at_once:
        own, following, last = (F.xxhash64(c, F.lit(len(out))) for c in ("at", "next", "_next"))
        shorter = written(_look_ahead(seen, seen, (following > own) & (F.col("_next").isNull() | (following > last))))
        taken = shorter.where("taken IS NOT NULL").select(F.col("taken").alias("at"))
        out.append(seen.join(taken, "at", "left_semi"))
        seen = written(shorter.drop("taken").join(taken, "at", "left_anti"))
    while not seen.where("next IS NOT NULL").isEmpty():
        seen = written(_look_ahead(seen, seen, F.lit(True)).drop("taken"))
    for missing in reversed(out):
        seen = seen.unionByName(written(_look_ahead(missing, seen, F.lit(True)).drop("taken")))
    return seen


def friendship_bridges(edges: DataFrame, links_at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """(src, dst, cut_off) of every bridge among simple ``edges(src, dst)``.

    ``cut_off`` is the number of vertices in the smaller of the two parts that
    its component falls into.
    """
    edges = materialize(edges.select("src", "dst"))
    tree, joined = spanning_forest(edges)
    others = edge_ends(edges.join(tree, ["src", "dst"], "left_anti"))
    low, high = F.least("id", "other"), F.greatest("id", "other")
    labels = others.groupBy("id").agg(F.bit_xor(F.xxhash64(low, high)).alias("x1"), F.bit_xor(F.xxhash64(high, low, F.lit(1))).alias("x2"))
    arcs = materialize(_walk(tree, joined, labels))

    seen = _to_the_end(arcs, links_at_once)
    behind = seen.join(arcs.select("at", "src", "dst", *[F.col(x).alias(f"own_{x}") for x in _LABELS]), "at")
    # the arcs between an edge's two directions are those of one side
    side = behind.groupBy(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).agg(
        F.first("end").alias("end"), ((F.max("n") - F.min("n") + 1) / 2).cast("long").alias("part"),
        *[F.bit_xor(F.col(x).bitwiseXOR(F.col(f"own_{x}"))).alias(x) for x in _LABELS])
    sizes = seen.groupBy("end").agg((F.max("n") / 2 + 1).cast("long").alias("size"))
    return (side.where("x1 = 0 AND x2 = 0").join(broadcast_if_small(sizes, MAX_BROADCAST_TREES), "end")
            .select("src", "dst", F.least("part", F.col("size") - F.col("part")).alias("cut_off")))
