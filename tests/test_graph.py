"""Graph mining: hand-sized cases, brute force on random graphs, SQL on the samples."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir
from lodestar.operators import blocks
from lodestar.operators import components as cc
from lodestar.operators import cores
from lodestar.operators import graph as g
from lodestar.operators import pagerank as pr
from lodestar.operators import peeling
from lodestar.operators import sweep
from lodestar.plans import graph as pg

EDGES = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (3, 5), (4, 5), (5, 6), (6, 7),
         (7, 8), (9, 10)]


def arcs_of(spark, edges, extra=()):
    rows = list(edges) + [(b, a) for a, b in edges] + list(extra)
    return spark.createDataFrame(rows, "user_id BIGINT, friend_id BIGINT")


@pytest.fixture
def hand(spark):
    # made-up repeats, a one-way arc, a self-arc and a null friend
    return g.simple_graph(arcs_of(spark, EDGES, [(1, 2), (8, 7), (11, 11), (12, None)]))


def test_stats_and_degrees(hand):
    row = g.graph_stats(hand).first()
    assert (row.n_vertices, row.n_edges) == (12, 12)
    degrees = {r.id: r.degree for r in g.vertex_degrees(hand).collect()}
    assert degrees[11] == 0 and degrees[12] == 0 and degrees[3] == 4
    assert sum(degrees.values()) == 2 * 12


def test_components(spark):
    graph = g.simple_graph(arcs_of(spark, EDGES))
    labels = {r.id: r.component for r in cc.connected_components(graph).collect()}
    assert {v: labels[v] for v in range(1, 9)} == {v: 1 for v in range(1, 9)}
    assert labels[9] == 9 and labels[10] == 9


def test_peeling_trace_and_densest(spark):
    graph = g.simple_graph(arcs_of(spark, EDGES))
    res = peeling.densest_subgraph(graph, 0.1)
    trace = [(r.n_vertices, r.n_edges) for r in res.trace.orderBy("round").collect()]
    assert trace == [(10, 12), (5, 8), (2, 1)]
    assert sorted(r.id for r in res.members.collect()) == [1, 2, 3, 4, 5]
    assert res.dense_density == pytest.approx(1.6)
    assert res.n_rounds == 3


def test_pagerank_and_sweep_hand_sized(spark):
    graph = g.simple_graph(arcs_of(spark, EDGES))
    labels = cc.connected_components(graph)
    comp = cc.seed_component(graph, labels, 1)
    seeds = spark.createDataFrame([(1,)], "seed BIGINT")
    solved = pr.personalized_pagerank(comp, seeds)
    ranks = sweep.rank_by_score(solved.scores.select("id", "score"))
    rows = sweep.conductance_sweep(comp, ranks).orderBy("rank").collect()
    expected = [(1, 1, 0.277742, 3, 3, 1.0), (2, 3, 0.193331, 7, 5, 0.714286),
                (3, 4, 0.193331, 11, 5, 0.454545), (4, 2, 0.160859, 14, 2, 0.142857),
                (5, 5, 0.098744, 17, 1, 0.058824), (6, 6, 0.039008, 19, 1, 0.052632),
                (7, 7, 0.025955, 21, 1, 0.047619), (8, 8, 0.011031, 22, 0, 0.0)]
    got = [(r.rank, r.id, round(r.score, 6), r.volume, r.cut, round(r.conductance, 6))
           for r in rows]
    assert got == expected
    adj = sweep.ranked_adjacency(comp, ranks).collect()
    pairs = {(r.src_rank, r.dst_rank) for r in adj}
    assert len(pairs) == 2 * 11 and all((b, a) in pairs for a, b in pairs)


def test_unknown_and_isolated_seeds(spark, hand):
    seeds = spark.createDataFrame([(11,), (999,)], "seed BIGINT")
    rows = pr.personalized_pagerank(hand, seeds).scores.collect()
    assert [(r.seed, r.id, r.score) for r in rows] == [(11, 11, 1.0)]


def test_degree_audit_lists_loops(spark):
    arcs = arcs_of(spark, EDGES, [(3, 3), (3, 3), (4, 4)])
    rows = {r.id: (r.adjacency_sum, r.degree) for r in g.degree_audit(arcs).collect()}
    assert set(rows) == {3, 4}
    assert rows[3][1] - rows[3][0] == 1 and rows[4][1] - rows[4][0] == 1


def _random_edges(seed, n, m):
    rnd = random.Random(seed)
    edges = set()
    while len(edges) < m:
        a, b = rnd.randint(1, n), rnd.randint(1, n)
        if a != b:
            edges.add((min(a, b), max(a, b)))
    return sorted(edges)


def _brute_components(n_ids, edges):
    parent = {v: v for v in n_ids}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in n_ids if find(u) == find(v)) for v in n_ids}


def _brute_peel(ids, edges, eps):
    verts, es = set(ids), set(edges)
    trace = []
    while verts:
        n, m = len(verts), len(es)
        trace.append((n, m))
        deg = {v: 0 for v in verts}
        for a, b in es:
            deg[a] += 1
            deg[b] += 1
        keep = {v for v in verts if deg[v] > 2.0 * (1.0 + eps) * (float(m) / float(n))}
        verts = keep
        es = {(a, b) for a, b in es if a in keep and b in keep}
    return trace


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_against_brute_force(spark, seed):
    edges = _random_edges(seed, 40, 70)
    ids = sorted({v for e in edges for v in e})
    graph = g.simple_graph(arcs_of(spark, edges))
    labels = {r.id: r.component for r in cc.connected_components(graph).collect()}
    assert labels == _brute_components(ids, edges)
    res = peeling.densest_subgraph(graph, 0.1)
    assert [(r.n_vertices, r.n_edges) for r in res.trace.orderBy("round").collect()] == \
        _brute_peel(ids, edges, 0.1)
    # PageRank against a dense linear solve on the seed's component
    start = ids[0]
    comp_ids = [v for v in ids if labels[v] == labels[start]]
    index = {v: i for i, v in enumerate(comp_ids)}
    a = np.zeros((len(comp_ids), len(comp_ids)))
    for u, v in edges:
        if u in index and v in index:
            a[index[u], index[v]] = a[index[v], index[u]] = 1.0
    w = a / a.sum(axis=0, keepdims=True)
    e = np.zeros(len(comp_ids))
    e[index[start]] = 1.0
    exact = np.linalg.solve(np.eye(len(comp_ids)) - 0.85 * w, 0.15 * e)
    seeds = spark.createDataFrame([(start,)], "seed BIGINT")
    got = {r.id: r.score for r in pr.personalized_pagerank(graph, seeds).scores.collect()}
    assert set(got) == set(comp_ids)
    assert max(abs(got[v] - exact[index[v]]) / exact[index[v]] for v in comp_ids) < 1e-8


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("graph_vertices", pg.VERTICES_SQL),
    ("simple_edges", pg.EDGES_SQL),
    ("vertex_degrees", pg.DEGREES_SQL),
    ("graph_stats", pg.GRAPH_SIZE_SQL),
    ("degree_audit", pg.LOOP_DEGREE_GAPS_SQL),
    ("one_peel_round", pg.FIRST_PEEL_SURVIVORS_SQL),
])
def test_queries_match_sql(spark, folder, name, sql):
    assert_matches_sql(getattr(pg, name)(spark, data_dir(folder)), data_dir(folder), sql)


def test_sample_laws(spark):
    folder = data_dir("sf0.001")
    sizes = pg.component_sizes(spark, folder).collect()
    stats = pg.graph_stats(spark, folder).first()
    assert sum(r.n_vertices for r in sizes) == stats.n_vertices
    assert sum(r.n_edges for r in sizes) == stats.n_edges
    sweep_rows = pg.conductance_sweep(spark, folder).orderBy(F.desc("rank")).first()
    assert sweep_rows.cut == 0
    trace = pg.peeling_trace(spark, folder).orderBy("round").collect()
    best = pg.densest_subgraph_stats(spark, folder).first()
    assert best.density == max(r.density for r in trace)
    assert best.n_rounds == len(trace)


def test_seed_communities_by_brute_force(spark):
    # made-up graph: triangles 1-2-3 and 4-5-6 joined by 3-4, pendant 7, separate edge 10-11
    edges = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6), (6, 7), (10, 11)]
    ids = sorted({v for e in edges for v in e})
    graph = g.Graph(spark.createDataFrame([(v,) for v in ids], "id BIGINT"),
                    spark.createDataFrame(edges, "src BIGINT, dst BIGINT"))
    # made-up scores, with a tie between 5 and 6 under seed 1
    scores = {1: {1: 0.3, 2: 0.2, 3: 0.2, 4: 0.1, 5: 0.08, 6: 0.08, 7: 0.04},
              10: {10: 0.6, 11: 0.4}}
    score_df = spark.createDataFrame(
        [(s, v, x) for s, row in scores.items() for v, x in row.items()],
        "seed BIGINT, id BIGINT, score DOUBLE")
    got = sorted(tuple(r) for r in sweep.seed_communities(graph, score_df).collect())
    degree = {v: sum(v in e for e in edges) for v in ids}
    expected = []
    for seed, row in scores.items():
        order = sorted(row, key=lambda v: (-row[v], v))
        total = sum(degree[v] for v in order)
        best = None
        for k in range(1, len(order) + 1):
            inside = set(order[:k])
            vol = sum(degree[v] for v in inside)
            cut = sum((a in inside) != (b in inside) for a, b in edges)
            denom = min(vol, total - vol)
            if denom:
                best = min(best or (cut / denom, k), (cut / denom, k))
        phi, size = best
        expected += [(seed, k + 1, v, size, phi) for k, v in enumerate(order[:size])]
    assert got == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_seed_pagerank_stays_in_component(spark, folder):
    whole = {r.id: r.score for r in pg.personalized_pagerank(spark, data_dir(folder)).collect()}
    comp = pg._seed_graph(spark, data_dir(folder), 1)
    inside = {r.id: r.score for r in
              pr.personalized_pagerank(comp, spark.createDataFrame([(1,)], "seed BIGINT"))
              .scores.collect()}
    assert whole.keys() == inside.keys()
    assert all(abs(whole[v] - inside[v]) <= 1e-9 * max(inside[v], 1e-12) + 1e-15 for v in inside)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scored_vertices_are_the_seed_component(spark, folder):
    comp, _, ranks = pg._ranked(spark, data_dir(folder), 1)
    labelled = pg._seed_graph(spark, data_dir(folder), 1)
    assert sorted(r.id for r in comp.vertices.collect()) == \
        sorted(r.id for r in labelled.vertices.collect())
    assert sorted(tuple(r) for r in comp.edges.select("src", "dst").collect()) == \
        sorted(tuple(r) for r in labelled.edges.select("src", "dst").collect())
    assert [r.rank for r in ranks.orderBy("rank").collect()] == \
        list(range(1, labelled.vertices.count() + 1))


def test_seed_communities_on_odd_rows(spark):
    rows = pg.seed_communities(spark, data_dir("odd")).collect()
    by_seed = {}
    for r in rows:
        by_seed.setdefault(r.seed, []).append(r)
    for members in by_seed.values():
        size = members[0].community_size
        assert sorted(r.rank for r in members) == list(range(1, size + 1))
        assert len({r.id for r in members}) == size
        assert all(r.community_size == size and 0.0 <= r.conductance <= 1.0 for r in members)


def test_pagerank_reaches_the_end_of_a_long_path(spark):
    """Mass moves one arc a round; all vertices get a row however many rounds that takes."""
    n = 60
    graph = g.simple_graph(arcs_of(spark, [(i, i + 1) for i in range(n - 1)]))
    scores = {r.id: r.score for r in pr.personalized_pagerank(
        graph, spark.createDataFrame([(0,)], "seed BIGINT")).scores.collect()}
    degree = [1] + [2] * (n - 2) + [1]
    system = np.eye(n)
    for i in range(n - 1):
        system[i, i + 1] -= 0.85 / degree[i + 1]
        system[i + 1, i] -= 0.85 / degree[i]
    expected = np.linalg.solve(system, [0.15] + [0.0] * (n - 1))
    assert sorted(scores) == list(range(n))
    assert [scores[i] for i in range(n)] == pytest.approx(list(expected), rel=1e-6)


def test_pagerank_never_returns_a_part(spark):
    """A spectrum that does not fit makes the solve diverge, which must be an error."""
    graph = g.simple_graph(arcs_of(spark, [(1, 2), (2, 3), (3, 1)]))
    restart = spark.createDataFrame([(1, 1, 0.15)], "seed BIGINT, id BIGINT, b DOUBLE")
    with pytest.raises(RuntimeError):
        pr.solve_restart_system(pr.random_walk_arcs(graph), restart, 0.85, (0.01, 0.02), patience=2)


def peeled_cores(vertices, edges):
    """Core numbers by removing a vertex of least degree at a time."""
    near = {v: set() for v in vertices}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    core, k = {}, 0
    while near:
        v = min(near, key=lambda x: len(near[x]))
        k = max(k, len(near[v]))
        core[v] = k
        for other in near.pop(v):
            near[other].discard(v)
    return core


def test_core_numbers(spark):
    path = [(i, i + 1) for i in range(100, 125)]
    clique = [(a, b) for a in range(1, 6) for b in range(a + 1, 6)]
    arcs = clique + [(5, 6), (6, 7), (7, 5), (8, 8)] + path
    graph = g.simple_graph(spark.createDataFrame(arcs, "user_id BIGINT, friend_id BIGINT"))
    expected = peeled_cores({v for arc in arcs for v in arc}, [(a, b) for a, b in arcs if a != b])
    assert {r.id: r.core for r in cores.core_numbers(graph).collect()} == expected
    graph = pg.friendship_graph(spark, data_dir("odd"))
    expected = peeled_cores([r.id for r in graph.vertices.collect()], [tuple(r) for r in graph.edges.collect()])
    assert {r.id: r.core for r in cores.core_numbers(graph).collect()} == expected


def test_pagerank_on_a_long_path(spark):
    graph = g.simple_graph(arcs_of(spark, [(k, k + 1) for k in range(1, 2000)] + [(5000, 5001)]))
    scores = {r.id: r.score for r in pr.personalized_pagerank(graph, spark.createDataFrame([(1,)], "seed BIGINT")).scores.collect()}
    assert scores.keys() == set(range(1, 2001)) and sum(scores.values()) == pytest.approx(1.0)
    assert scores[1] > 0.15 and scores[2000] < 1e-12


def test_pagerank_of_more_seeds_than_are_solved_at_once(spark):
    edges = _random_edges(4, 40, 70)
    ids = sorted({v for e in edges for v in e})
    seeds = ids[:pr.SEEDS_AT_ONCE + 3]
    system = np.eye(len(ids))
    for a, b in edges:
        for src, dst in ((a, b), (b, a)):
            system[ids.index(dst), ids.index(src)] -= 0.85 / sum(src in e for e in edges)
    exact = np.linalg.inv(system) * 0.15
    rows = pr.personalized_pagerank(g.simple_graph(arcs_of(spark, edges)), spark.createDataFrame([(s,) for s in seeds], "seed BIGINT")).scores.collect()
    got = {(r.seed, r.id): r.score for r in rows}
    expected = {(s, v): exact[ids.index(v), ids.index(s)] for s in seeds for v in ids}
    assert len(rows) == len(got) and got == pytest.approx({k: x for k, x in expected.items() if x > 0}, rel=1e-8)


def test_blocks_send_a_vertex_once_to_each_block(spark):
    """A vertex with many arcs into a block is one number of the message, not one for each arc."""
    arcs = spark.createDataFrame([(a, b, 1.0) for k in range(1, 200) for a, b in ((0, k), (k, 0))], "src BIGINT, dst BIGINT, weight DOUBLE")
    ids = spark.createDataFrame([(0,), (900,)], "id BIGINT")  # 900 has no arcs
    rows = {r.block: r for r in blocks.lay_out(arcs, ids, 3).collect()}
    sizes = {b: np.frombuffer(r.sizes, np.int64) for b, r in rows.items()}
    home = next(b for b, r in rows.items() if 0 in np.frombuffer(r.ids, np.int64))
    assert sorted(v for r in rows.values() for v in np.frombuffer(r.ids, np.int64)) == [*range(200), 900]
    assert [sizes[home][b] for b in rows if b != home] == [1, 1]
    for b in rows.keys() - {home}:
        assert sizes[b][home] == len(set(np.frombuffer(rows[b].ids, np.int64)) - {900})
