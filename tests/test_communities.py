"""Triangles, bridges, communities and reach, against plain Python on small random graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from conftest import data_dir
from lodestar.operators import bridges, communities, components, neighbourhoods, reach, triangles
from lodestar.operators import graph as g
from lodestar.plans import graph as pg


def random_graph(seed):
    """Groups of friends, trees that hang on them, a long path, a hub, and separate pairs."""
    rng = random.Random(seed)
    edges = set()
    for group in range(4):
        members = range(20 * group, 20 * group + 20)
        edges |= {e for e in combinations(members, 2) if rng.random() < 0.3}
    edges |= {(5, 25), (30, 45), (31, 46), (79, 200)} | {(k, k + 1) for k in range(200, 260)}
    edges |= {(rng.randrange(300, 300 + k), 300 + k) for k in range(1, 40)} | {(3, 300), (400, 401), (410, 411), (411, 412), (410, 412)}
    edges |= {(1, k) for k in range(500, 540)}
    return edges


def neighbours(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    return near


def reached(near, start, hops=10**9, without=()):
    seen, edge = {start}, {start}
    while edge and hops > 0:
        edge = {y for x in edge for y in near[x] if y not in seen and {x, y} != set(without)}
        seen, hops = seen | edge, hops - 1
    return seen


def modularity(edges, community):
    inside, degree = {}, {}
    for a, b in edges:
        for v in (a, b):
            degree[community[v]] = degree.get(community[v], 0) + 1
        if community[a] == community[b]:
            inside[community[a]] = inside.get(community[a], 0) + 1
    m = len(edges)
    return sum(inside.get(c, 0) / m - (d / (2 * m)) ** 2 for c, d in degree.items())


def louvain(edges):
    """Vertices in id order move to the best neighbouring community; then communities become vertices."""
    w, m = {}, len(edges)
    for a, b in edges:
        w.setdefault(a, {})[b] = w.setdefault(b, {})[a] = 1
    k, own = {v: sum(x.values()) for v, x in w.items()}, {v: v for v in w}
    while True:
        com, total, moved = {v: v for v in w}, dict(k), True
        while moved:
            moved = False
            for v in sorted(w):
                links = {com[v]: 0}
                for u, x in w[v].items():
                    if u != v:
                        links[com[u]] = links.get(com[u], 0) + x
                total[com[v]] -= k[v]
                best = max(sorted(links), key=lambda c: links[c] - k[v] * total[c] / (2 * m) + (c == com[v]) * 1e-9)
                moved, com[v] = moved or best != com[v], best
                total[best] += k[v]
        own = {v: com[c] for v, c in own.items()}
        if len(set(com.values())) == len(w):
            return own
        merged, size = {}, {}
        for v, near in w.items():
            size[com[v]] = size.get(com[v], 0) + k[v]
            for u, x in near.items():
                row = merged.setdefault(com[v], {})
                row[com[u]] = row.get(com[u], 0) + x
        w, k = merged, size


@pytest.fixture(scope="module")
def case(spark):
    edges = random_graph(1)
    arcs = [(a, b) for a, b in edges] + [(b, a) for a, b in list(edges)[::2]] + [(900, 900), (901, None)]
    return edges, g.simple_graph(spark.createDataFrame(arcs, "user_id BIGINT, friend_id BIGINT"))


def test_triangles(case):
    edges, graph = case
    near = neighbours(edges)
    got = {r.id: (r.degree, r.triangles, r.clustering) for r in triangles.triangle_clustering(graph).collect()}
    assert got.keys() == near.keys() | {900, 901}
    assert got[900] == (0, 0, None)
    for v, friends in near.items():
        n, d = sum(b in near[a] for a, b in combinations(friends, 2)), len(friends)
        assert got[v] == (d, n, pytest.approx(2 * n / (d * (d - 1))) if d > 1 else None)


def test_bridges(case):
    edges, graph = case
    near, expected = neighbours(edges), set()
    for a, b in edges:
        side = reached(near, a, without=(a, b))
        if b not in side:
            expected.add((min(a, b), max(a, b), min(len(side), len(reached(near, b, without=(a, b))))))
    assert {tuple(r) for r in bridges.friendship_bridges(graph.edges).collect()} == expected


def test_bridges_on_shortened_walks(spark):
    """A path, a star and separate pairs, with walks that are shortened to a few arcs first."""
    path, star, pairs = ([(k, k + 1) for k in range(40)], [(100, 100 + k) for k in range(1, 20)], [(200 + 2 * k, 201 + 2 * k) for k in range(10)])
    edges = spark.createDataFrame([*path, (0, 2), *star, *pairs], "src BIGINT, dst BIGINT")
    expected = {(a, b, min(b, 41 - b)) for a, b in path[2:]} | {(*e, 1) for e in [*star, *pairs]}
    assert {tuple(r) for r in bridges.friendship_bridges(edges, links_at_once=20).collect()} == expected


def test_no_bridges_without_edges(spark):
    assert bridges.friendship_bridges(spark.createDataFrame([], "src BIGINT, dst BIGINT")).collect() == []


def test_reach(case):
    edges, graph = case
    near = neighbours(edges)
    got = {(r.id, r.hops): r.reach for r in reach.reach_by_hops(graph).collect()}
    assert len(got) == 6 * (len(near) + 2) and all(got[v, h] == 0 for v in (900, 901) for h in range(1, 7))
    for hops in range(1, 7):
        exact = {v: len(reached(near, v, hops)) - 1 for v in near}
        near_enough = sum(abs(got[v, hops] - n) <= max(1, n / 10) for v, n in exact.items())
        assert near_enough >= 0.95 * len(near)
        assert hops == 1 or all(got[v, hops] >= got[v, hops - 1] for v in near)


def test_friends_share_a_home(spark):
    """Most edges stay at home, so that little of what passes along them is shuffled."""
    edges = [(10 * k + a, 10 * k + b) for k in range(60) for a, b in combinations(range(10), 2)] + [(10 * k, 10 * k + 10) for k in range(59)]
    graph = g.Graph(spark.range(601), spark.createDataFrame(edges, "src BIGINT, dst BIGINT"))
    home = {r.id: r.home for r in neighbourhoods.homes(graph.vertices, g.edge_ends(graph.edges), 4).collect()}
    assert sorted(home) == list(range(601)) and len(set(home.values())) > 16
    assert sum(home[a] == home[b] for a, b in edges) > 0.9 * len(edges)


def test_edges_are_told_apart_by_fingerprint(spark):
    """Whatever their order, equal edges have one fingerprint, and other edges of the same ids have another."""
    def of(*edges):
        return components._fingerprint(spark.createDataFrame(edges, "src BIGINT, dst BIGINT"))
    assert of((1, 2), (3, 4)) == of((3, 4), (1, 2)) != of((1, 3), (2, 4))


def check_communities(edges, rows):
    near, community = neighbours(edges), {r.id: r.community for r in rows}
    members = {}
    for v, c in community.items():
        members.setdefault(c, set()).add(v)
    assert all(c == min(group) for c, group in members.items())
    inner = neighbours({(a, b) for a, b in edges if community[a] == community[b]})
    assert all(len(group) == 1 or reached(inner, c) == group for c, group in members.items())
    assert near.keys() <= community.keys()
    assert modularity(edges, community) >= 0.95 * modularity(edges, louvain(edges))


def test_communities(case):
    edges, graph = case
    found = communities.modularity_communities(graph)
    rows = found.collect()
    check_communities(edges, rows)
    of = {r.id: r.community for r in rows}
    ties = {r.community: (r.members, r.edges_inside, r.edges_leaving) for r in communities.community_ties(graph.edges, found).collect()}
    for c in set(of.values()):
        inside = sum(of[a] == of[b] == c for a, b in edges)
        leaving = sum((of[a] == c) != (of[b] == c) for a, b in edges)
        assert ties[c] == (sum(x == c for x in of.values()), inside, leaving)


def test_communities_of_the_sample(spark, out_dir):
    edges = {tuple(r) for r in pg.simple_edges(spark, data_dir("sf0.01")).collect()}
    check_communities(edges, pg.modularity_communities(spark, data_dir("sf0.01"), out_dir).collect())
    assert spark.read.parquet(f"{out_dir}/community_ties").agg({"edges_inside": "sum"}).first()[0] > 0


def test_totals_of_communities_are_not_sent_to_every_task(spark):
    ends = spark.createDataFrame([(1, 2, 1.0), (2, 1, 1.0)], "id BIGINT, other BIGINT, w DOUBLE")
    state = spark.createDataFrame([(1, 1.0, 1), (2, 1.0, 2)], "id BIGINT, k DOUBLE, community BIGINT")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = communities._moved(ends, state, 2.0, 0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
