"""Personalized PageRank for many seeds at once, on blocks of the graph.

The scores solve ``x = b + c * W x`` where W moves mass along weighted arcs
(``(W x)(dst) = sum of weight * x(src)``). For PageRank on an undirected graph
W = A D^-1, c is the damping factor and b = (1 - c) e_seed.

Instead of the plain power iteration (error shrinking by c = 0.85 per round),
the solver takes Chebyshev steps: I - cW has a real spectrum inside a known
interval ([1-c, 1+c] for a random walk on an undirected graph, [1-c, 1] when W
is similar to a positive semi-definite matrix), so the error shrinks by about
0.56 per round for c = 0.85 and no inner products are needed.

A cycle of rounds solves for what is still missing from x, in single precision,
which halves the messages. x and its true residual are kept in double precision
and corrected after each cycle, so the result is as exact as with doubles
throughout (iterative refinement). Convergence is tested on the residual of every
vertex, relative to its value, so vertices far from the seed with tiny scores are
resolved as well as the large ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import broadcast_if_small, materialize, materialize_partitioned
from lodestar.operators.blocks import (LAYOUT, LAYOUT_SQL, MESSAGES_SQL, array_of, block_count, block_of, lay_out,
                                       receive, send)
from lodestar.operators.components import connected_components
from lodestar.operators.graph import Graph, edge_ends, vertex_degrees
from lodestar.session import ship_package


MAX_BROADCAST_SEEDS = 1_000_000
SEEDS_AT_ONCE = 8
_STATE_SQL = f"{LAYOUT_SQL}, x binary, r binary, reached bigint, open bigint, residual double, edge boolean"


@dataclass
class SolveResult:
    scores: DataFrame   # (seed, id, score)
    iterations: int
    complete: bool = True  # whether the mass has reached every vertex that it can reach


def chebyshev_steps(lo: float, hi: float, rounds: int) -> list[float]:
    """Step lengths whose ``rounds`` steps together shrink errors best for a spectrum in [lo, hi].

    Each is as far as possible from those before it, which keeps rounding errors small on the way.
    """
    roots = [(hi + lo) / 2 + (hi - lo) / 2 * np.cos((2 * j + 1) * np.pi / (2 * rounds)) for j in range(rounds)]
    order = [roots.pop(0)]
    while roots:
        order.append(roots.pop(int(np.argmax([np.log(np.abs(np.subtract(order, x))).sum() for x in roots]))))
    return [float(1 / x) for x in order]


def _moved(row: pa.Table, messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The values z of a block and W z."""
    z, received = receive(row, messages, np.float32)
    target, slot, weight = (array_of(row, c, t) for c, t in (("target", np.int32), ("slot", np.int32), ("weight", np.float64)))
    return z, np.stack([np.bincount(target, weight * values[slot], z.shape[1]) for values in received])


def _state(row: pa.Table, x: np.ndarray, r: np.ndarray, rtol: float, atol: float) -> pa.Table:
    small = np.abs(r) <= np.maximum(rtol * np.abs(x), atol)
    return pa.table({**{name: row[name] for name in LAYOUT}, "x": pa.array([x.tobytes()], pa.binary()), "r": pa.array([r.tobytes()], pa.binary()),
                     "reached": [np.count_nonzero(x)], "open": [np.count_nonzero(~small)],
                     "residual": [float(np.abs(r).max(initial=0.0))], "edge": [bool(((x == 0) & (r != 0)).any())]})


def _cycle(state: DataFrame, c: float, steps: list[float], rtol: float, atol: float) -> DataFrame:
    """``state`` after solving (I - cW) z = r by one step of each length and adding z to x."""
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(k, 1)])
                r = array_of(row, "r", np.float64).reshape(-1, len(array_of(row, "ids", np.int64)))
                yield from send(row, (steps[0] * r).astype(np.float32)).to_batches()

    def further(step: float):
        def take(key: tuple, row: pa.Table, messages: pa.Table) -> pa.Table:
            z, moved = _moved(row, messages)
            r = array_of(row, "r", np.float64).reshape(z.shape)
            return send(row, (z + step * (r - z + c * moved)).astype(np.float32))
        return take

    def last(key: tuple, row: pa.Table, messages: pa.Table) -> pa.Table:
        z, moved = _moved(row, messages)
        x, r = (array_of(row, name, np.float64).reshape(z.shape) for name in ("x", "r"))
        return _state(row, x + z, r - z + c * moved, rtol, atol)

    messages = state.select("block", "ids", "sent", "sizes", "r").mapInArrow(first, MESSAGES_SQL)
    known = state.select(*LAYOUT, "r").groupBy("block")
    for step in steps[1:]:
        messages = known.cogroup(messages.groupBy("block")).applyInArrow(further(step), MESSAGES_SQL)
    return state.groupBy("block").cogroup(messages.groupBy("block")).applyInArrow(last, _STATE_SQL)


def _scores(state: DataFrame, seeds: list[int]) -> DataFrame:
    """(seed, id, score) of the vertices that the mass has reached."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in zip(batch["ids"], batch["x"]):
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                for seed, score in zip(seeds, np.frombuffer(x.as_buffer()).reshape(len(seeds), -1)):
                    some = score != 0
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(some.sum(), seed)), pa.array(ids[some]), pa.array(score[some])],
                                                     names=["seed", "id", "score"])

    return state.select("ids", "x").mapInArrow(unpack, "seed bigint, id bigint, score double")


def _solve(layout: DataFrame, blocks: int, restart: DataFrame, seeds: list[int], c: float, steps: list[float],
           rtol: float, atol: float, patience: int) -> SolveResult:
    """The solution for a few ``seeds``."""
    parts = int(layout.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def start(key: tuple, row: pa.Table, restart: pa.Table) -> pa.Table:
        ids = array_of(row, "ids", np.int64)
        r = np.zeros((len(seeds), len(ids)))
        np.add.at(r, (np.searchsorted(seeds, restart["seed"].to_numpy()), np.searchsorted(ids, restart["id"].to_numpy())),
                  restart["b"].to_numpy())
        return _state(row, np.zeros(r.shape), r, rtol, atol)

    chosen = restart.where(F.col("seed").isin(seeds)).select("seed", "id", F.col("b").cast("double"), block_of("id", blocks).alias("block"))
    state = materialize_partitioned(layout.groupBy("block").cogroup(chosen.groupBy("block"))
                                    .applyInArrow(start, _STATE_SQL), parts, "block")
    best, stalled, rounds = (0, float("inf"), float("inf")), 0, 0
    while True:
        state = materialize_partitioned(_cycle(state, c, steps, rtol, atol), parts, "block")
        rounds += len(steps)
        reached, unresolved, residual, edge = state.agg(F.sum("reached"), F.sum("open"), F.max("residual"), F.bool_or("edge")).first()
        if unresolved == 0:
            return SolveResult(_scores(state, seeds), rounds, not edge)
        better = reached > best[0] or unresolved < best[1] or residual < best[2]
        stalled = 0 if better else stalled + 1
        if stalled >= patience:
            raise RuntimeError(f"the restart system stopped converging after {rounds} rounds with {unresolved} open rows")
        best = max(reached, best[0]), min(unresolved, best[1]), min(residual, best[2])


def solve_restart_system(arcs: DataFrame, restart: DataFrame, c: float,
                         spectrum: tuple[float, float], rtol: float = 1e-10,
                         atol: float = 1e-15, patience: int = 5, rounds_per_job: int = 18) -> SolveResult:
    """Solve ``x = b + c W x`` for every seed.

    ``arcs``: (src, dst, weight); ``restart``: (seed, id, b). Rows only appear
    for vertices the mass has reached. ``SEEDS_AT_ONCE`` seeds are solved together.
    ``rounds_per_job`` rounds are planned together and then
    materialized as a reliable checkpoint, where convergence is tested: every
    row's residual must be within ``rtol`` of its value or below ``atol``. Mass moves
    one arc a round and fades on the way, so in a deep graph the solve ends before
    the last vertices are reached; ``complete`` is false then, and their scores are
    0 but for less than ``atol``. When for ``patience`` jobs in a row no new vertex is
    reached and neither the residuals nor the number of unresolved rows shrink, the
    solve fails rather than return a part of the result.
    """
    spark = arcs.sparkSession
    ship_package(spark)
    restart = materialize(restart)
    seeds = sorted(row.seed for row in restart.select("seed").distinct().collect())
    if not seeds:
        return SolveResult(spark.createDataFrame([], "seed bigint, id bigint, score double"), 0)
    arcs = materialize(arcs)
    blocks = block_count(arcs)
    layout = lay_out(arcs, restart.select("id"), blocks)
    steps = chebyshev_steps(*spectrum, rounds_per_job)
    solved = [_solve(layout, blocks, restart, seeds[k:k + SEEDS_AT_ONCE], c, steps, rtol, atol, patience)
              for k in range(0, len(seeds), SEEDS_AT_ONCE)]
    return SolveResult(reduce(DataFrame.unionByName, [s.scores for s in solved]), max(s.iterations for s in solved),
                       all(s.complete for s in solved))


def random_walk_arcs(graph: Graph) -> DataFrame:
    """(src, dst, weight = 1/deg(src)) for both directions of every edge."""
    degrees = vertex_degrees(graph).where(F.col("degree") > 0)
    return (edge_ends(graph.edges)
            .join(degrees.withColumnRenamed("degree", "d"), "id")
            .select(F.col("id").alias("src"), F.col("other").alias("dst"),
                    (F.lit(1.0) / F.col("d")).alias("weight")))


def _with_unreached(graph: Graph, seeds: DataFrame, scores: DataFrame) -> DataFrame:
    """``scores`` with a score of 0 for the vertices of each seed's component that have none."""
    labels = connected_components(graph)
    parts = materialize(seeds.join(labels.withColumnRenamed("id", "seed"), "seed"))
    members = labels.join(broadcast_if_small(parts, MAX_BROADCAST_SEEDS), "component").select("seed", "id", F.lit(0.0).alias("score"))
    return materialize(scores.unionByName(members).groupBy("seed", "id").agg(F.sum("score").alias("score")))


def personalized_pagerank(graph: Graph, seeds: DataFrame, damping: float = 0.85,
                          rtol: float = 1e-10) -> SolveResult:
    """Scores of ``p = (1-d) e_seed + d A D^-1 p`` for each seed in ``seeds(seed)``.

    Scores of a seed sum to 1 over its component; an edgeless seed scores 1
    alone and a seed that is not a vertex gives no rows.
    """
    known = seeds.select(F.col("seed").cast("long")).distinct().join(
        graph.vertices.select(F.col("id").alias("seed")), "seed", "left_semi")
    restart = known.select("seed", F.col("seed").alias("id"), F.lit(1.0 - damping).alias("b"))
    solved = solve_restart_system(random_walk_arcs(graph), restart, damping,
                                  (1.0 - damping, 1.0 + damping), rtol)
    if not solved.complete:
        solved.scores = _with_unreached(graph, known, solved.scores)
    # Normalize per seed: an edgeless seed keeps its restart mass only, and the
    # sum of a converged solution is 1 up to rounding.
    totals = solved.scores.groupBy("seed").agg(F.sum("score").alias("_total"))
    scores = (solved.scores.join(totals, "seed")
              .select("seed", "id", (F.col("score") / F.col("_total")).alias("score")))
    return SolveResult(scores, solved.iterations)
