"""Friend suggestions: hand-sized graph, laws, and SQL over the sample tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir
from lodestar.operators import friends as fr
from lodestar.plans import friends as pf

EDGES = [(1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4), (3, 5), (4, 5), (5, 6), (6, 7),
         (7, 8), (9, 10)]


@pytest.fixture
def arcs(spark):
    both = EDGES + [(b, a) for a, b in EDGES]
    # made-up dirty rows: a repeat, a self-arc and a null friend
    dirty = both + [(1, 2), (3, 3), (4, None)]
    return spark.createDataFrame(dirty, "user_id BIGINT, friend_id BIGINT")


def test_hand_sized_suggestions(arcs):
    recs = fr.recommend_friends(fr.mutual_friend_counts(fr.clean_arcs(arcs)))
    got = {(r.user_id, r.candidate_id): r.n_mutual for r in recs.collect()}
    expected = {(1, 5): 2, (2, 5): 2, (3, 6): 1, (4, 6): 1, (5, 1): 2, (5, 2): 2, (5, 7): 1,
                (6, 3): 1, (6, 4): 1, (6, 8): 1, (7, 5): 1, (8, 6): 1}
    assert got == expected
    lists = {r.user_id: r.suggestions for r in fr.suggestion_lists(recs).collect()}
    assert lists[5] == "1,2,7"
    assert 9 not in lists and 10 not in lists


def test_no_self_or_existing_friend(arcs):
    clean = fr.clean_arcs(arcs)
    recs = fr.recommend_friends(fr.mutual_friend_counts(clean))
    assert recs.where(F.col("user_id") == F.col("candidate_id")).isEmpty()
    existing = clean.select("user_id", F.col("friend_id").alias("candidate_id"))
    assert recs.join(existing, ["user_id", "candidate_id"]).isEmpty()


def test_popular_friend_is_paired_by_many_tasks(spark):
    n = 2500
    clean = spark.range(1, n + 1).select(F.col("id").alias("user_id"), F.lit(0).cast("long").alias("friend_id"))
    shares = [r["count"] for r in fr.user_pairs(clean).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(shares) == n * (n - 1)
    assert len(shares) > 1 and max(shares) < 0.8 * sum(shares)
    counts = fr.mutual_friend_counts(clean).agg(F.count("*"), F.min("n_mutual"), F.max("n_mutual")).first()
    assert tuple(counts) == (n * (n - 1), 1, 1)


def test_pairs_with_only_a_popular_friend_are_not_all_built(spark):
    n = 2500
    clean = spark.range(1, n + 1).select(F.col("id").alias("user_id"), F.lit(0).cast("long").alias("friend_id"))
    counts = fr.mutual_friend_counts(clean, best=10)
    assert counts.count() < 30 * n  # of n * (n - 1)
    assert fr.recommend_friends(counts).groupBy("user_id").count().where("count = 10").count() == n


@pytest.mark.parametrize("seed", [1, 2])
def test_suggestions_need_no_other_pairs(spark, seed):
    rng = random.Random(seed)
    arcs = {(rng.randrange(120), int(rng.random() ** 3 * 120)) for _ in range(500)} | {(7, k) for k in range(0, 120, 2)}
    clean = fr.clean_arcs(spark.createDataFrame(sorted(arcs), "user_id BIGINT, friend_id BIGINT"))
    for n in (1, 4):
        assert sorted(fr.recommend_friends(fr.mutual_friend_counts(clean, best=n), n).collect()) == \
            sorted(fr.recommend_friends(fr.mutual_friend_counts(clean), n).collect())


def test_early_restriction_equals_late(arcs):
    clean = fr.clean_arcs(arcs)
    late = fr.recommend_friends(fr.mutual_friend_counts(clean)).where(F.col("user_id").isin(5, 9))
    early = fr.recommend_friends(fr.mutual_friend_counts(clean, users=[5, 9]))
    assert sorted(late.collect()) == sorted(early.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("read_friend_arcs", pf.LOADED_ARCS_SQL),
    ("friend_candidates", pf.FRIEND_CANDIDATES_SQL),
    ("mutual_friend_counts", pf.MUTUAL_FRIEND_COUNTS_SQL),
    ("recommend_friends", pf.RANKED_SUGGESTIONS_SQL),
    ("recommend_friends_for_users", pf.SUGGESTIONS_FOR_DEFAULT_USERS_SQL),
    ("suggestion_lists", pf.SUGGESTION_STRINGS_SQL),
])
def test_queries_match_sql(spark, folder, name, sql):
    assert_matches_sql(getattr(pf, name)(spark, data_dir(folder)), data_dir(folder), sql)


def test_job_writes_and_returns_ranked_rows(spark, out_dir):
    folder = data_dir("odd")
    got = pf.friend_suggestion_job(spark, folder, out_dir)
    assert_matches_sql(got, folder, pf.RANKED_SUGGESTIONS_SQL)
    lists = spark.read.parquet(f"{out_dir}/suggestion_lists")
    assert_matches_sql(lists, folder, pf.SUGGESTION_STRINGS_SQL)
    rejected = spark.read.parquet(f"{out_dir}/rejected_arcs")
    assert rejected.where(F.col("reason").isNull()).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_hidden_friends_come_back(spark, folder):
    assert_matches_sql(pf.friend_suggestion_evaluation_job(spark, data_dir(folder)), data_dir(folder),
                       pf.SUGGESTION_HIT_RATES_SQL)


def test_hit_rates_without_hidden_friends(spark):
    arcs = spark.createDataFrame([(1, 2), (3, 2)], "user_id BIGINT, friend_id BIGINT")
    split = fr.hide_last_friends(arcs)
    recs = fr.recommend_friends(fr.mutual_friend_counts(arcs))
    rows = fr.hit_rates(recs, split.where("hidden"), 2).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, None), (2, 0, 0, None)]


@pytest.mark.parametrize("name", ["friend_candidates", "mutual_friend_counts"])
def test_pairs_of_a_popular_friend_are_not_shuffled(spark, monkeypatch, name):
    n, shuffled, not_friends = 200, [], fr._not_friends

    def counted(pairs, *rest):
        shuffled.append(pairs.count())
        return not_friends(pairs, *rest)

    monkeypatch.setattr(fr, "_not_friends", counted)
    lists = {u: {0, u % n + 1} for u in range(1, n + 1)}  # all list 0 and the next user
    clean = spark.createDataFrame([(u, f) for u, friends in lists.items() for f in friends], "user_id BIGINT, friend_id BIGINT")
    got = sorted(tuple(r) for r in getattr(fr, name)(clean).collect())
    last = 0 if name == "friend_candidates" else 1
    assert got == [(u, c, last) for u in lists for c in lists if c != u and c not in lists[u]]
    assert sum(shuffled) < 10 * n  # of n * (n - 1)


def test_known_candidates_of_busy_users_are_left_out_too(spark):
    lists = {u: {0, u % 20 + 1, *range(1, u // 5)} - {u} for u in range(1, 21)}
    arcs = fr._by_favourite(spark.createDataFrame([(u, f) for u, friends in lists.items() for f in friends], "user_id BIGINT, friend_id BIGINT"))
    left = [(0, u, c) for u in lists for c in lists if c != u and c not in lists[u]]
    for most in (0, 1, 1_000):
        assert sorted(tuple(r) for r in fr._same_top(arcs, fr._friends_of_same_top(arcs), most).collect()) == left


def test_friends_among_counted_pairs_are_found_without_a_join(spark):
    """Users who list each other both ways, one way or not, besides null, repeated and own ids."""
    lists = {1: {2, 9}, 2: {1, 9}, 3: {1, 9}, 4: {8, 9}, 5: {4, 8, 9}, 6: {7}, 9: {1, 4}, 10: {8}}
    rows = [(u, f) for u, friends in lists.items() for f in friends]
    arcs = spark.createDataFrame(rows + rows[:5] + [(3, 3), (6, None), (11, None)], "user_id BIGINT, friend_id BIGINT")
    counts = fr.mutual_friend_counts(fr.clean_arcs(arcs), best=10)
    assert sorted(tuple(r) for r in counts.collect()) == sorted(
        (u, c, len(lists[u] & lists[c])) for u in lists for c in lists if u != c and c not in lists[u] and lists[u] & lists[c])
    assert "LeftAnti" not in counts._jdf.queryExecution().optimizedPlan().toString()
