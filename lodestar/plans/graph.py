"""Graph-mining queries over the simple friendship graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodestar.functions.lineage import materialize
from lodestar.operators import bridges, communities, cores, reach, triangles
from lodestar.operators import components as cc
from lodestar.operators import graph as g
from lodestar.operators import pagerank as pr
from lodestar.operators import peeling
from lodestar.operators import sweep
from lodestar.session import scratch_folder
from lodestar.sources.tables import read_files, read_table, table_path

EPSILON = 0.1
CELEBRITY_SEEDS = tuple(range(1, 9))

VERTICES_SQL = """
SELECT DISTINCT id FROM (SELECT user_id AS id FROM friend_arcs
                         UNION ALL SELECT friend_id FROM friend_arcs) v
WHERE id IS NOT NULL
"""

EDGES_SQL = """
SELECT DISTINCT least(user_id, friend_id) AS src, greatest(user_id, friend_id) AS dst
FROM friend_arcs WHERE friend_id IS NOT NULL AND user_id IS NOT NULL AND user_id <> friend_id
"""

DEGREES_SQL = f"""
SELECT v.id, count(e.id)::BIGINT AS degree
FROM ({VERTICES_SQL}) v
LEFT JOIN (SELECT src AS id FROM ({EDGES_SQL}) a UNION ALL SELECT dst FROM ({EDGES_SQL}) b) e
  ON v.id = e.id
GROUP BY v.id
"""

GRAPH_SIZE_SQL = f"""
SELECT n_vertices, n_edges,
       CASE WHEN n_vertices = 0 THEN 0.0::DOUBLE
            ELSE n_edges::DOUBLE / n_vertices::DOUBLE END AS density
FROM (SELECT (SELECT count(*) FROM ({VERTICES_SQL}) v)::BIGINT AS n_vertices,
             (SELECT count(*) FROM ({EDGES_SQL}) e)::BIGINT AS n_edges) s
"""

LOOP_DEGREE_GAPS_SQL = """
WITH multi AS (SELECT DISTINCT user_id AS a, friend_id AS b FROM friend_arcs
               WHERE friend_id IS NOT NULL AND user_id IS NOT NULL),
ends AS (SELECT a AS id, CASE WHEN a = b THEN 2 ELSE 1 END AS deg, 1 AS adj FROM multi
         UNION ALL SELECT b, 1, 1 FROM multi WHERE a <> b)
SELECT id, sum(adj)::BIGINT AS adjacency_sum, sum(deg)::BIGINT AS degree
FROM ends GROUP BY id HAVING sum(adj) <> sum(deg)
"""

FIRST_PEEL_SURVIVORS_SQL = f"""
WITH deg AS ({DEGREES_SQL}),
size AS (SELECT count(*) AS n, sum(degree) / 2 AS m FROM deg),
keep AS (SELECT id FROM deg, size
         WHERE degree::DOUBLE > 2.0::DOUBLE * (1.0::DOUBLE + 0.1::DOUBLE) * (m::DOUBLE / n::DOUBLE)),
kept_edges AS (SELECT e.src, e.dst FROM ({EDGES_SQL}) e
               WHERE e.src IN (SELECT id FROM keep) AND e.dst IN (SELECT id FROM keep))
SELECT k.id, count(x.id)::BIGINT AS degree
FROM keep k LEFT JOIN (SELECT src AS id FROM kept_edges UNION ALL SELECT dst FROM kept_edges) x
  ON k.id = x.id
GROUP BY k.id
"""


def friendship_graph(spark: SparkSession, data_dir: str) -> g.Graph:
    return g.simple_graph(read_table(spark, data_dir, "friend_arcs"))


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return friendship_graph(spark, data_dir).vertices


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return friendship_graph(spark, data_dir).edges


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.vertex_degrees(friendship_graph(spark, data_dir))


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.graph_stats(friendship_graph(spark, data_dir))


def degree_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.degree_audit(read_table(spark, data_dir, "friend_arcs"))


def one_peel_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return peeling.one_peel_round(friendship_graph(spark, data_dir), EPSILON)


def _peel(spark: SparkSession, data_dir: str) -> peeling.PeelResult:
    return peeling.densest_subgraph(friendship_graph(spark, data_dir), EPSILON)


def densest_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    return _peel(spark, data_dir).members


def densest_subgraph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    res = _peel(spark, data_dir)
    return spark.createDataFrame(
        [(res.dense_vertices, res.dense_edges, res.dense_density, res.n_rounds)],
        "n_vertices BIGINT, n_edges BIGINT, density DOUBLE, n_rounds INT")


def peeling_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return _peel(spark, data_dir).trace


def dense_community_job(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Peel the simple graph with eps = 0.1 and write its tables.

    Written under ``out_dir``: ``vertices`` and ``edges`` of the simple graph,
    ``members`` of the densest subgraph and the per-round ``trace``. Returns
    one row comparing the whole graph with the densest subgraph.
    """
    out = out_dir or scratch_folder(spark, "dense_community")
    graph = friendship_graph(spark, data_dir)
    graph.vertices.write.mode("overwrite").parquet(f"{out}/vertices")
    graph.edges.write.mode("overwrite").parquet(f"{out}/edges")
    stored = g.Graph(spark.read.parquet(f"{out}/vertices"), spark.read.parquet(f"{out}/edges"))
    res = peeling.densest_subgraph(stored, EPSILON)
    res.members.write.mode("overwrite").parquet(f"{out}/members")
    res.trace.write.mode("overwrite").parquet(f"{out}/trace")
    return spark.createDataFrame(
        [(res.graph_vertices, res.graph_edges, res.graph_density,
          res.dense_vertices, res.dense_edges, res.dense_density)],
        "graph_vertices BIGINT, graph_edges BIGINT, graph_density DOUBLE, "
        "dense_vertices BIGINT, dense_edges BIGINT, dense_density DOUBLE")


def _labels(spark: SparkSession, data_dir: str) -> tuple[g.Graph, DataFrame]:
    graph = friendship_graph(spark, data_dir)
    graph = g.Graph(materialize(graph.vertices), materialize(graph.edges))
    return graph, cc.connected_components(graph)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labels(spark, data_dir)[1]


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    graph, labels = _labels(spark, data_dir)
    return cc.component_sizes(graph, labels)


def _seed_graph(spark: SparkSession, data_dir: str, seed: int) -> g.Graph:
    graph, labels = _labels(spark, data_dir)
    comp = cc.seed_component(graph, labels, seed)
    return g.Graph(materialize(comp.vertices), materialize(comp.edges))


def seed_component(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    return g.vertex_degrees(_seed_graph(spark, data_dir, seed))


def _seed_scores(spark: SparkSession, graph: g.Graph, seed: int) -> pr.SolveResult:
    seeds = spark.createDataFrame([(seed,)], "seed BIGINT")
    return pr.personalized_pagerank(graph, seeds)


def personalized_pagerank(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """PageRank from one seed; its rows cover exactly the seed's component.

    The mass never leaves the component, so the solve runs on the whole graph
    and no component labelling is needed.
    """
    graph = friendship_graph(spark, data_dir)
    graph = g.Graph(materialize(graph.vertices), materialize(graph.edges))
    return _seed_scores(spark, graph, seed).scores.select("id", "score")


def multi_seed_pagerank(spark: SparkSession, data_dir: str,
                        seeds=CELEBRITY_SEEDS) -> DataFrame:
    """PageRank from each seed alone, all seeds solved in the same iterations.

    A seed's mass never leaves its component, so the whole graph is used and
    each seed's rows cover exactly its component.
    """
    graph = friendship_graph(spark, data_dir)
    graph = g.Graph(materialize(graph.vertices), materialize(graph.edges))
    seed_df = spark.createDataFrame([(int(s),) for s in seeds], "seed BIGINT")
    return pr.personalized_pagerank(graph, seed_df).scores


def _ranked(spark: SparkSession, data_dir: str, seed: int):
    """The seed's component, its PageRank and the ranks of its vertices.

    A converged solve has a row for every vertex of the seed's component and
    no other, so the component is read off the scores: its vertices are the
    scored ids and its edges those whose first end is scored.
    """
    graph = friendship_graph(spark, data_dir)
    graph = g.Graph(materialize(graph.vertices), materialize(graph.edges))
    solved = _seed_scores(spark, graph, seed)
    scores = materialize(solved.scores.select("id", "score"))
    ids = scores.select("id")
    comp = g.Graph(ids, materialize(graph.edges.join(ids.withColumnRenamed("id", "src"),
                                                     "src", "left_semi")))
    ranks = materialize(sweep.rank_by_score(scores))
    return comp, solved, ranks


def ranked_adjacency(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    comp, _, ranks = _ranked(spark, data_dir, seed)
    return sweep.ranked_adjacency(comp, ranks)


def conductance_sweep(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    comp, _, ranks = _ranked(spark, data_dir, seed)
    return sweep.conductance_sweep(comp, ranks).drop("score")


def seed_communities(spark: SparkSession, data_dir: str,
                     seeds=CELEBRITY_SEEDS) -> DataFrame:
    """Members of each seed's lowest-conductance PageRank sweep prefix, one row per member."""
    graph = friendship_graph(spark, data_dir)
    graph = g.Graph(materialize(graph.vertices), materialize(graph.edges))
    seed_df = spark.createDataFrame([(int(s),) for s in seeds], "seed BIGINT")
    solved = pr.personalized_pagerank(graph, seed_df)
    return sweep.seed_communities(graph, materialize(solved.scores))


def seed_community_sweep_job(spark: SparkSession, data_dir: str, seed: int = 1,
                             out_dir: str | None = None) -> DataFrame:
    """Label components, isolate the seed's, score it, and sweep conductance.

    Written under ``out_dir``: ``components``, ``seed_vertices``,
    ``seed_edges``, ``scores``, ``ranked_adjacency`` and ``sweep``. A solver
    that stops before converging is logged as a warning.
    """
    out = out_dir or scratch_folder(spark, "seed_community")
    graph = friendship_graph(spark, data_dir)
    graph = g.Graph(materialize(graph.vertices), materialize(graph.edges))
    labels = cc.connected_components(graph)
    labels.write.mode("overwrite").parquet(f"{out}/components")
    comp = cc.seed_component(graph, spark.read.parquet(f"{out}/components"), seed)
    comp.vertices.write.mode("overwrite").parquet(f"{out}/seed_vertices")
    comp.edges.write.mode("overwrite").parquet(f"{out}/seed_edges")
    comp = g.Graph(spark.read.parquet(f"{out}/seed_vertices"),
                   spark.read.parquet(f"{out}/seed_edges"))
    solved = _seed_scores(spark, comp, seed)
    solved.scores.select("id", "score").write.mode("overwrite").parquet(f"{out}/scores")
    ranks = materialize(sweep.rank_by_score(spark.read.parquet(f"{out}/scores")))
    sweep.ranked_adjacency(comp, ranks).write.mode("overwrite").parquet(f"{out}/ranked_adjacency")
    sweep.conductance_sweep(comp, ranks).write.mode("overwrite").parquet(f"{out}/sweep")
    return spark.read.parquet(f"{out}/sweep").select(
        "rank", "id", "score", "volume", "cut", "conductance")


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core number of every user: how deep they sit in the dense part of the friendship graph."""
    return cores.core_numbers(friendship_graph(spark, data_dir))


def triangle_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pairs of each user's friends are friends too, as a number and as a share."""
    return triangles.triangle_clustering(friendship_graph(spark, data_dir))


def friendship_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friendships whose loss would split a group, with the size of the part cut off."""
    return bridges.friendship_bridges(friendship_graph(spark, data_dir).edges)


def reach_by_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many other users each user reaches within one to six steps of friendship."""
    return reach.reach_by_hops(friendship_graph(spark, data_dir))


def modularity_communities(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           pattern: str = "*.parquet") -> DataFrame:
    """One community for every user, from the arc files whose names match ``pattern``.

    Written under ``out_dir``: ``communities``, which is returned, and
    ``community_ties`` with the members of each community, the edges inside and those leaving it.
    """
    out = out_dir or scratch_folder(spark, "communities")
    graph = g.simple_graph(read_files(spark, "friend_arcs", [table_path(data_dir, "friend_arcs")], pattern))
    graph = g.Graph(materialize(graph.vertices), materialize(graph.edges))
    communities.modularity_communities(graph).write.mode("overwrite").parquet(f"{out}/communities")
    stored = spark.read.parquet(f"{out}/communities")
    communities.community_ties(graph.edges, stored).write.mode("overwrite").parquet(f"{out}/community_ties")
    return stored
