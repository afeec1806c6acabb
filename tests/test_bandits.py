"""Bandit state, decision rules and curves."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir
from lodestar.functions import best_of
from lodestar.operators import bandits as bd
from lodestar.plans import bandits as pb
from lodestar.sources import pulls as pl

LOG = [(1, 1.0), (2, 0.0), (3, 1.0), (4, 0.0), (1, 1.0), (3, 0.0), (1, 0.0), (1, 1.0)]


@pytest.fixture
def pulls(spark):
    rows = [(100 + t, 1, t + 1, arm, r) for t, (arm, r) in enumerate(LOG)]
    return spark.createDataFrame(
        rows, "event_id BIGINT, experiment_id BIGINT, step BIGINT, arm INT, reward DOUBLE")


def test_arm_state_and_scores(spark, pulls):
    stats = bd.arm_stats(pulls)
    got = {r.arm: (r.n_played, r.mean_reward) for r in stats.collect()}
    assert got == {1: (4, 0.75), 2: (1, 0.0), 3: (2, 0.5), 4: (1, 0.0)}
    for alpha, expected in [(0.5, [1.198531, 0.897061, 1.134318, 0.897061]),
                            (0.1, [0.839706, 0.179412, 0.626864, 0.179412])]:
        alphas = spark.createDataFrame([(1, alpha)], "experiment_id BIGINT, ucb_alpha DOUBLE")
        rows = sorted(bd.ucb1(stats, alphas).collect(), key=lambda r: r.arm)
        assert [round(r.ucb, 6) for r in rows] == expected
        assert [r.chosen for r in rows] == [True, False, False, False]


def test_posteriors(pulls):
    conj = {r.arm: (r.alpha, r.beta) for r in bd.thompson_posterior(pulls).collect()}
    assert conj == {1: (4.0, 2.0), 2: (1.0, 2.0), 3: (2.0, 2.0), 4: (1.0, 2.0)}
    cum = {r.arm: (r.alpha, r.beta) for r in
           bd.thompson_posterior(pulls, update="cumulative").collect()}
    assert cum == {1: (9.0, 3.0), 2: (1.0, 2.0), 3: (3.0, 2.0), 4: (1.0, 2.0)}


def test_curves(spark, pulls):
    warm = spark.createDataFrame([(1, 4)], "experiment_id BIGINT, warmup BIGINT")
    rows = bd.reward_curves(pulls, warm).orderBy("game").collect()
    assert [(r.game, round(r.value, 6)) for r in rows] == [(1, 0.6), (2, 0.5), (3, 0.428571),
                                                           (4, 0.5)]
    comp = bd.reward_curves(pulls, warm, complement=True).orderBy("game").collect()
    assert [round(r.value, 6) for r in comp] == [0.4, 0.5, 0.571429, 0.5]


def test_regret_by_brute_force(pulls):
    # best arm mean is arm 1's 3/4; regret after t pulls is t * 3/4 minus the rewards so far
    rows = bd.regret_curves(pulls).orderBy("t").collect()
    expected, total = [], 0.0
    for t, (_, r) in enumerate(LOG, start=1):
        total += r
        expected.append((t, 0.75 * t - total))
    assert [(r.t, round(r.cumulative_regret, 9)) for r in rows] == expected
    assert all(math.isclose(r.average_regret, r.cumulative_regret / r.t) for r in rows)


def test_warmup_served_first(spark, pulls):
    extra = spark.createDataFrame([(1, 6), (1, 5)], "experiment_id BIGINT, arm INT")
    stats = bd.arm_stats(pulls, extra)
    assert [(r.arm, r.position) for r in bd.warmup_arms(stats).orderBy("position").collect()] \
        == [(5, 1), (6, 2)]
    choice = bd.epsilon_greedy(stats).first()
    assert (choice.arm, choice.epsilon, choice.explored) == (5, None, False)


def synthetic_stats(spark, n_exp, n_arms, pulls_each):
    rows = [(e, a, pulls_each, float(a % 2), float(a % 2)) for e in range(n_exp)
            for a in range(1, n_arms + 1)]
    return spark.createDataFrame(rows, "experiment_id BIGINT, arm INT, n_played BIGINT, "
                                       "reward_sum DOUBLE, mean_reward DOUBLE")


def test_epsilon_greedy_laws(spark):
    # made-up state: 4 arms, 36 pulls each, so j = 141 and epsilon = 16 / 141
    stats = synthetic_stats(spark, 3000, 4, 36)
    rows = bd.epsilon_greedy(stats, c=16.0, seed=7).collect()
    eps = 16.0 / 141.0
    explored = [r for r in rows if r.explored]
    n = len(rows)
    assert abs(len(explored) - n * eps) <= 4 * math.sqrt(n * eps * (1 - eps))
    counts = [sum(1 for r in explored if r.arm == a) for a in range(1, 5)]
    m = len(explored)
    assert all(abs(c - m / 4) <= 4 * math.sqrt(m * 0.25 * 0.75) for c in counts)
    assert all(r.arm in (1, 3) for r in rows if not r.explored)
    again = bd.epsilon_greedy(stats.repartition(7), c=16.0, seed=7).collect()
    assert sorted(rows) == sorted(again)


def test_thompson_laws(spark):
    stats = synthetic_stats(spark, 1500, 3, 5)
    post = stats.select("experiment_id", "arm", (F.lit(1.0) + F.col("reward_sum")).alias("alpha"),
                        (F.lit(1.0) + F.col("n_played") - F.col("reward_sum")).alias("beta"))
    rows = bd.thompson_sample(post, stats, seed=3).collect()
    mean_theta = sum(r.theta for r in rows) / len(rows)
    means = [r.alpha / (r.alpha + r.beta) for r in rows]
    var = sum(r.alpha * r.beta / ((r.alpha + r.beta) ** 2 * (r.alpha + r.beta + 1))
              for r in rows) / len(rows) ** 2
    assert abs(mean_theta - sum(means) / len(means)) < 4 * math.sqrt(var)
    per_exp = {}
    for r in rows:
        per_exp.setdefault(r.experiment_id, []).append(r)
    assert all(sum(r.chosen for r in v) == 1 for v in per_exp.values())
    again = bd.thompson_sample(post.repartition(5), stats.repartition(3), seed=3).collect()
    assert sorted(rows) == sorted(again)


def test_next_arm_on_sample(spark, out_dir):
    folder = data_dir("sf0.01")
    rows = pb.next_arm_job(spark, folder, out_dir).collect()
    n_exp = spark.read.parquet(f"{folder}/experiments.parquet").count()
    assert len(rows) == n_exp
    state = spark.read.parquet(f"{out_dir}/arm_state")
    arms = {(r.experiment_id, r.arm) for r in state.collect()}
    assert all((r.experiment_id, r.next_arm) in arms for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("read_pull_log", pb.READ_PULL_LOG_SQL),
    ("binarize_rewards", pb.BINARIZED_SQL),
    ("arm_stats", pb.ARM_STATS_SQL),
    ("warmup_arms", pb.WARMUP_ARMS_SQL),
    ("ucb1_scores", pb.UCB1_SCORES_SQL),
    ("thompson_posterior", pb.THOMPSON_POSTERIOR_SQL),
    ("thompson_posterior_cumulative", pb.THOMPSON_CUMULATIVE_SQL),
    ("ucb1_replay", pb.UCB1_REPLAY_SQL),
    ("reward_curves", pb.REWARD_CURVES_SQL),
    ("complication_curves", pb.COMPLICATION_CURVES_SQL),
    ("policy_comparison", pb.POLICY_COMPARISON_SQL),
    ("regret_curves", pb.REGRET_CURVES_SQL),
])
def test_queries_match_sql(spark, folder, name, sql):
    assert_matches_sql(getattr(pb, name)(spark, data_dir(folder)), data_dir(folder), sql)


def test_curve_job(spark, out_dir):
    folder = data_dir("odd")
    assert_matches_sql(pb.bandit_curve_job(spark, folder, out_dir), folder, pb.BANDIT_CURVES_SQL)


def test_reward_threshold(spark):
    log = spark.createDataFrame([(1, 1, 1, 1, 0.2), (2, 1, 2, 1, 0.1999), (3, 1, 3, 1, None), (1, 1, 1, 1, 0.2)],
                                "event_id BIGINT, experiment_id BIGINT, step BIGINT, arm INT, outcome DOUBLE")
    assert {r.event_id: r.reward for r in pl.binarize_rewards(log).collect()} == {1: 1.0, 2: 0.0, 3: None}
    assert [tuple(r) for r in pl.repeated_deliveries(log).collect()] == [(1, 2)]


def test_replay_by_hand(pulls):
    got = sorted(tuple(r)[1:] for r in bd.ucb1_replay(pulls, default_alpha=2.0).collect())
    assert got == [(5, 1, 1, True), (6, 3, 3, True), (7, 1, 1, True), (8, 1, 2, False)]


def _made_up_pulls(spark, played):
    """Pulls from {experiment: [(arm, reward), ...]}, made up for the tests."""
    rows = [(100_000 * e + t, e, t, arm, r) for e, log in played.items() for t, (arm, r) in enumerate(log, 1)]
    return spark.createDataFrame(
        rows, "event_id BIGINT, experiment_id BIGINT, step BIGINT, arm INT, reward DOUBLE")


def test_policies_by_hand(spark):
    pulls = _made_up_pulls(spark, {1: [(1, 1.0), (2, 0.0)], 2: [(1, 1.0)] * 4, 3: [(1, 0.0)]})
    settings = spark.createDataFrame([(1, "ucb1"), (2, "ucb1"), (3, "thompson")], "experiment_id BIGINT, policy STRING")
    got = {r.policy: tuple(r)[1:] for r in bd.policy_comparison(pulls, settings).collect()}
    assert got == {"ucb1": (2, 6, 5 / 6, 0.75), "thompson": (1, 1, 0.0, 0.0)}


def test_next_arm_under_each_policy(spark):
    clear = [(1, 0.0), (2, 1.0)] * 300  # arm 2 always wins
    pulls = _made_up_pulls(spark, {1: clear, 2: clear, 3: clear, 4: clear})
    arms = spark.createDataFrame([(e, a) for e in range(1, 5) for a in ((1, 2) if e < 4 else (1, 2, 3, 4))],
                                 "experiment_id BIGINT, arm INT")
    settings = spark.createDataFrame([(1, "epsilon_greedy", None), (2, "ucb1", 0.5), (3, "thompson", None), (4, "ucb1", 0.5)],
                                     "experiment_id BIGINT, policy STRING, ucb_alpha DOUBLE")
    got = {r.experiment_id: (r.next_arm, r.warmup) for r in bd.next_arm(pulls, arms, settings, c=0.0).collect()}
    assert got == {1: (2, False), 2: (2, False), 3: (2, False), 4: (3, True)}


def test_set_aside_pulls_are_written(spark, out_dir):
    folder = data_dir("odd")
    pb.read_pull_log(spark, folder, out_dir)
    raw = pb.pull_log(spark, folder)
    lost = spark.read.parquet(f"{out_dir}/lost_outcomes")
    assert lost.where("outcome IS NOT NULL").isEmpty()
    assert lost.count() == raw.where("outcome IS NULL").select("event_id").distinct().count()
    extra = spark.read.parquet(f"{out_dir}/repeated_deliveries").agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert extra == raw.count() - raw.select("event_id").distinct().count()


def test_chance_of_the_best_arm(spark):
    rng = np.random.default_rng(5)
    for alpha, beta in [([4, 1, 2], [2, 2, 2]), ([1, 900_001, 3], [1, 100_001, 1]), ([1.0], [1.0]),
                        ([5, 5, 5, 1], [9, 9, 9, 1]), ([1, 1], [1, 1_000_000])]:
        got = best_of.chance_of_largest(np.array(alpha, float), np.array(beta, float))
        draws = rng.beta(alpha, beta, size=(200_000, len(alpha))).argmax(axis=1)
        assert np.abs(got - np.bincount(draws, minlength=len(alpha)) / len(draws)).max() < 0.005
        assert abs(got.sum() - 1.0) < 0.001


def test_best_arm_job(spark):
    rows = pb.best_arm_job(spark, data_dir("odd")).collect()
    stats = {(r.experiment_id, r.arm): r for r in pb.arm_stats(spark, data_dir("odd")).collect()}
    assert len(rows) == len(stats)
    assert all(stats[r.experiment_id, r.arm].n_played == r.n_played for r in rows)
    total = {}
    for r in rows:
        total[r.experiment_id] = total.get(r.experiment_id, 0.0) + r.p_best
    assert all(abs(t - 1.0) < 0.01 for t in total.values())


def test_policy_replay(spark, pulls):
    # Arms 1..4 hold the rewards 1101, 0, 10 and 0. After one play each, UCB1 (alpha 0.5) sees
    # j=1: means 1, 0, 1, 0 -> arm 1 (1); j=2: 1 + .5*sqrt(ln 2) = 1.42 against 1 + .5*sqrt(2 ln 2) = 1.59
    # -> arm 3 (0); j=3: 1.52 against 0.5 + .52 -> arm 1 (0); j=4: 0.67 + .48 = 1.15, arms 2 and 4
    # 0.83, arm 3 0.5 + .59 = 1.09 -> arm 1 (1); j=5: 0.75 + .45 = 1.20 against 1.13 -> arm 1 is used up.
    experiments = spark.createDataFrame([(1, None), (2, 0.1)], "experiment_id BIGINT, ucb_alpha DOUBLE")
    for block in (1, 3, 1 << 16):
        got = {r.policy: r for r in bd.policy_replay(pulls, experiments, block_size=block).collect()}
        assert set(got) == {"epsilon_greedy", "ucb1", "thompson"}
        assert (got["ucb1"].n_played, got["ucb1"].mean_reward) == (8, 0.5)
        assert all(4 <= r.n_played <= 8 for r in got.values())


def test_replay_in_rounds(spark, monkeypatch):
    rng = np.random.default_rng(3)
    pulls = _made_up_pulls(spark, {1: [(int(a), float(r)) for a, r in zip(rng.integers(1, 4, 150), rng.integers(0, 2, 150))],
                                   2: [(1, 1.0)] * 40})
    experiments = spark.createDataFrame([(1, 0.3)], "experiment_id BIGINT, ucb_alpha DOUBLE")
    whole = sorted(bd.policy_replay(pulls, experiments).collect())
    assert [r.n_played for r in whole if r.experiment_id == 2] == [40] * 3

    def watched(state, packed, *settings, work=bd.replay.continue_replay):
        assert packed["rewards"].str.len().sum() <= 3 * 16 * 2  # arms, blocks and plays in a block
        return work(state, packed, *settings)

    monkeypatch.setattr(bd.replay, "continue_replay", watched)
    assert sorted(bd.policy_replay(pulls, experiments, block_size=2).collect()) == whole
