"""Bandit queries over the pull log, the configured arms and the experiment settings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from lodestar.functions.lineage import broadcast_if_small
from lodestar.operators import bandits as bd
from lodestar.operators import outcomes as oc
from lodestar.session import scratch_folder
from lodestar.sources import pulls as pl
from lodestar.sources.tables import read_table

log = logging.getLogger(__name__)

EPSILON_C = 16.0
SEED = 0

DISTINCT_PULLS_SQL = "SELECT DISTINCT * FROM pull_log"

READ_PULL_LOG_SQL = f"""
SELECT event_id, experiment_id, step, arm, outcome FROM ({DISTINCT_PULLS_SQL}) p
WHERE outcome IS NOT NULL
"""

BINARIZED_SQL = f"""
SELECT event_id, experiment_id, step, arm,
       CASE WHEN outcome < 0.2::DOUBLE THEN 0.0::DOUBLE
            WHEN outcome >= 0.2::DOUBLE THEN 1.0::DOUBLE END AS reward
FROM ({DISTINCT_PULLS_SQL}) p
"""

PULLS_SQL = f"SELECT * FROM ({BINARIZED_SQL}) b WHERE reward IS NOT NULL"

ARMS_SQL = f"""
SELECT DISTINCT experiment_id, arm FROM (
  SELECT experiment_id, arm FROM ({PULLS_SQL}) p
  UNION ALL SELECT experiment_id, arm FROM experiment_arms) a
"""

ARM_STATS_SQL = f"""
SELECT a.experiment_id, a.arm, coalesce(s.n, 0)::BIGINT AS n_played,
       coalesce(s.r, 0.0)::DOUBLE AS reward_sum,
       coalesce(s.r / s.n, 0.0)::DOUBLE AS mean_reward
FROM ({ARMS_SQL}) a
LEFT JOIN (SELECT experiment_id, arm, count(*) AS n, sum(reward) AS r
           FROM ({PULLS_SQL}) p GROUP BY 1, 2) s USING (experiment_id, arm)
"""

PLAYED_ARM_STATS_SQL = f"SELECT * FROM ({ARM_STATS_SQL}) s WHERE n_played > 0"

WARMUP_ARMS_SQL = f"""
SELECT experiment_id, arm,
       row_number() OVER (PARTITION BY experiment_id ORDER BY arm)::INTEGER AS position
FROM ({ARM_STATS_SQL}) s WHERE n_played = 0
"""

UCB1_SCORES_SQL = f"""
WITH s AS ({ARM_STATS_SQL}),
e AS (SELECT experiment_id, sum(n_played) - count(*) + 1 AS j FROM s GROUP BY experiment_id
      HAVING min(n_played) > 0),
u AS (SELECT s.experiment_id, s.arm,
             s.mean_reward + coalesce(x.ucb_alpha, 0.5::DOUBLE)
               * sqrt(2.0 * ln(e.j::DOUBLE) / s.n_played::DOUBLE) AS ucb
      FROM s JOIN e USING (experiment_id) LEFT JOIN experiments x USING (experiment_id))
SELECT experiment_id, arm, ucb,
       row_number() OVER (PARTITION BY experiment_id ORDER BY ucb DESC, arm) = 1 AS chosen
FROM u
"""

THOMPSON_POSTERIOR_SQL = f"""
SELECT experiment_id, arm, 1.0 + reward_sum AS alpha, 1.0 + n_played - reward_sum AS beta
FROM ({ARM_STATS_SQL}) s
"""

THOMPSON_CUMULATIVE_SQL = f"""
WITH r AS (SELECT experiment_id, arm,
                  sum(reward) OVER w AS s_t, sum(1.0 - reward) OVER w AS f_t
           FROM ({PULLS_SQL}) p
           WINDOW w AS (PARTITION BY experiment_id, arm ORDER BY step, event_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT experiment_id, arm, sum(s_t) AS s, sum(f_t) AS f FROM r GROUP BY 1, 2)
SELECT a.experiment_id, a.arm, 1.0 + coalesce(t.s, 0.0) AS alpha, 1.0 + coalesce(t.f, 0.0) AS beta
FROM ({ARMS_SQL}) a LEFT JOIN t USING (experiment_id, arm)
"""

_CURVE_BASE_SQL = f"""
WITH w AS (SELECT experiment_id, count(*) AS warmup FROM experiment_arms GROUP BY 1),
r AS (SELECT experiment_id,
             row_number() OVER o AS t,
             sum(reward) OVER o AS s
      FROM ({PULLS_SQL}) p
      WINDOW o AS (PARTITION BY experiment_id ORDER BY step, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.experiment_id, (t - coalesce(w.warmup, 0))::BIGINT AS game, s / t AS mean_reward
FROM r LEFT JOIN w USING (experiment_id) WHERE t - coalesce(w.warmup, 0) > 0
"""

REWARD_CURVES_SQL = _CURVE_BASE_SQL

COMPLICATION_CURVES_SQL = f"""
SELECT experiment_id, game, 1.0 - mean_reward AS failure_rate FROM ({_CURVE_BASE_SQL}) c
"""

BANDIT_CURVES_SQL = f"""
SELECT c.experiment_id, x.policy, c.game, c.mean_reward, 1.0 - c.mean_reward AS failure_rate
FROM ({_CURVE_BASE_SQL}) c JOIN experiments x USING (experiment_id)
"""

POLICY_COMPARISON_SQL = f"""
WITH e AS (SELECT experiment_id, count(*) AS n, sum(reward) AS s FROM ({PULLS_SQL}) p GROUP BY 1)
SELECT x.policy, count(*)::BIGINT AS n_experiments, sum(n)::BIGINT AS n_pulls,
       sum(s) / sum(n) AS mean_reward, avg(s / n) AS mean_experiment_reward
FROM e JOIN experiments x USING (experiment_id) GROUP BY x.policy
"""

REGRET_CURVES_SQL = f"""
WITH p AS ({PULLS_SQL}),
b AS (SELECT experiment_id, max(m) AS best_mean
      FROM (SELECT experiment_id, arm, avg(reward) AS m FROM p GROUP BY 1, 2) a GROUP BY 1),
r AS (SELECT experiment_id, row_number() OVER o AS t, sum(reward) OVER o AS s FROM p
      WINDOW o AS (PARTITION BY experiment_id ORDER BY step, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT r.experiment_id, x.policy, r.t::BIGINT AS t, b.best_mean,
       r.t * b.best_mean - r.s AS cumulative_regret, (r.t * b.best_mean - r.s) / r.t AS average_regret
FROM r JOIN b USING (experiment_id) JOIN experiments x USING (experiment_id)
"""

UCB1_REPLAY_SQL = f"""
WITH p AS (SELECT q.*, row_number() OVER (PARTITION BY experiment_id ORDER BY step, event_id) AS t
           FROM ({PULLS_SQL}) q
           WHERE experiment_id IN (SELECT experiment_id FROM experiments WHERE policy = 'ucb1')),
a AS (SELECT * FROM ({ARMS_SQL}) a0 WHERE experiment_id IN (SELECT experiment_id FROM p)),
na AS (SELECT experiment_id, count(*) AS n_arms FROM a GROUP BY 1),
g AS (SELECT p.experiment_id, p.t, p.step, p.arm, a.arm AS cand,
             coalesce(sum(CASE WHEN p.arm = a.arm THEN 1 ELSE 0 END) OVER w, 0) AS n_before,
             coalesce(sum(CASE WHEN p.arm = a.arm THEN p.reward ELSE 0.0 END) OVER w, 0.0) AS s_before
      FROM p JOIN a USING (experiment_id)
      WINDOW w AS (PARTITION BY p.experiment_id, a.arm ORDER BY p.t
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
u AS (SELECT g.*, s_before / n_before + coalesce(x.ucb_alpha, 0.5::DOUBLE)
               * sqrt(2.0 * ln((t - 1 - na.n_arms + 1)::DOUBLE) / n_before) AS ucb
      FROM g JOIN na USING (experiment_id) JOIN experiments x USING (experiment_id)),
k AS (SELECT experiment_id, t, step, arm, min(n_before) AS min_n,
             arg_max(cand, (ucb, -cand)) AS replay_arm
      FROM u GROUP BY 1, 2, 3, 4)
SELECT experiment_id, step, arm AS logged_arm, replay_arm::INTEGER AS replay_arm,
       replay_arm = arm AS matched
FROM k WHERE min_n >= 1
"""


REWARD_SHIFTS_SQL = f"""
WITH r AS (SELECT experiment_id, arm, step, event_id, reward::BIGINT AS reward, count(*) OVER a AS n, sum(reward) OVER a AS won,
                  row_number() OVER o - 1 AS k, sum(reward) OVER o - reward AS before FROM ({PULLS_SQL}) p
           WINDOW a AS (PARTITION BY experiment_id, arm), o AS (PARTITION BY experiment_id, arm ORDER BY step, event_id)),
d AS (SELECT *, abs(n * before - k * won) AS distance FROM r WHERE k > 0 AND won > 0 AND won < n),
b AS (SELECT *, row_number() OVER (PARTITION BY experiment_id, arm ORDER BY distance DESC, k) AS nth FROM d)
SELECT experiment_id, arm, n::BIGINT AS n_played, step AS change_step, before / k AS mean_before,
       (won - before) / (n - k) AS mean_after, distance / sqrt(n * won * (n - won)) AS statistic,
       distance / sqrt(n * won * (n - won)) > 1.358 AS shifted
FROM b WHERE nth = 1
"""


def pull_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pull_log")


def rewarded(spark: SparkSession, data_dir: str) -> DataFrame:
    return pl.rewarded_pulls(pull_log(spark, data_dir))


def configured_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiment_arms")


def experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "experiments")


def warmup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(experiment_id, warmup): the number of configured arms of each experiment."""
    return configured_arms(spark, data_dir).groupBy(bd.EXP).agg(
        F.count(F.lit(1)).alias("warmup"))


def _set_aside(raw: DataFrame, out: str) -> None:
    """Write ``lost_outcomes`` and ``repeated_deliveries`` of a pull log under ``out`` and log their numbers."""
    report = pl.delivery_report(raw)
    log.info("pull_log: %d rows, %d repeated deliveries dropped, %d lost outcomes set aside in %s",
             report["rows"], report["repeats"], report["lost"], out)
    pl.lost_outcomes(raw).write.mode("overwrite").parquet(f"{out}/lost_outcomes")
    pl.repeated_deliveries(raw).write.mode("overwrite").parquet(f"{out}/repeated_deliveries")


def read_pull_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct pulls with an outcome; lost outcomes and repeated deliveries are written under ``out_dir``."""
    raw = pull_log(spark, data_dir)
    _set_aside(raw, out_dir or scratch_folder(spark, "pull_log"))
    return (pl.distinct_pulls(raw).where(F.col("outcome").isNotNull())
            .select("event_id", "experiment_id", "step", "arm", "outcome"))


def binarize_rewards(spark: SparkSession, data_dir: str,
                     threshold: float = pl.REWARD_THRESHOLD) -> DataFrame:
    return pl.binarize_rewards(pull_log(spark, data_dir), threshold)


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.arm_stats(rewarded(spark, data_dir), configured_arms(spark, data_dir))


def arm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stats(spark, data_dir)


def warmup_arms(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.warmup_arms(_stats(spark, data_dir))


def epsilon_greedy_choice(spark: SparkSession, data_dir: str, c: float = EPSILON_C,
                          seed: int = SEED) -> DataFrame:
    return bd.epsilon_greedy(_stats(spark, data_dir), c, seed)


def ucb1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.ucb1(_stats(spark, data_dir), experiments(spark, data_dir))


def thompson_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.thompson_posterior(rewarded(spark, data_dir), configured_arms(spark, data_dir))


def thompson_posterior_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.thompson_posterior(rewarded(spark, data_dir), configured_arms(spark, data_dir),
                                 update="cumulative")


def thompson_choice(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    pulls = rewarded(spark, data_dir)
    arms = configured_arms(spark, data_dir)
    return bd.thompson_sample(bd.thompson_posterior(pulls, arms), bd.arm_stats(pulls, arms), seed)


def ucb1_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    settings = experiments(spark, data_dir)
    ucb_ids = settings.where(F.col("policy") == "ucb1").select(bd.EXP)
    pulls = rewarded(spark, data_dir).join(ucb_ids, bd.EXP, "left_semi")
    arms = configured_arms(spark, data_dir).join(ucb_ids, bd.EXP, "left_semi")
    return bd.ucb1_replay(pulls, arms, settings)


def reward_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.reward_curves(rewarded(spark, data_dir), warmup_counts(spark, data_dir)).select(
        bd.EXP, "game", F.col("value").alias("mean_reward"))


def complication_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.reward_curves(rewarded(spark, data_dir), warmup_counts(spark, data_dir),
                            complement=True).select(bd.EXP, "game",
                                                    F.col("value").alias("failure_rate"))


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return bd.policy_comparison(rewarded(spark, data_dir), experiments(spark, data_dir))


def regret_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running regret against the best arm at every pull, labelled with the policy."""
    policies = experiments(spark, data_dir).select(bd.EXP, "policy")
    return bd.regret_curves(rewarded(spark, data_dir)).join(policies, bd.EXP).select(
        bd.EXP, "policy", "t", "best_mean", "cumulative_regret", "average_regret")


def next_arm_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 c: float = EPSILON_C, seed: int = SEED) -> DataFrame:
    """Compute arm state and each experiment's next arm under its own policy.

    Written under ``out_dir``: ``lost_outcomes``, ``repeated_deliveries``,
    ``pulls``, ``arm_state`` and ``decisions``. Returns the decisions as written.
    """
    out = out_dir or scratch_folder(spark, "next_arm")
    raw = pull_log(spark, data_dir)
    _set_aside(raw, out)
    pl.rewarded_pulls(raw).write.mode("overwrite").parquet(f"{out}/pulls")
    pulls = spark.read.parquet(f"{out}/pulls")
    arms = configured_arms(spark, data_dir)
    bd.arm_stats(pulls, arms).write.mode("overwrite").parquet(f"{out}/arm_state")
    stats = spark.read.parquet(f"{out}/arm_state")
    bd.next_arm(pulls, arms, experiments(spark, data_dir), c, seed, stats).write.mode(
        "overwrite").parquet(f"{out}/decisions")
    return spark.read.parquet(f"{out}/decisions").select(bd.EXP, "policy", "next_arm", "warmup")


def bandit_curve_job(spark: SparkSession, data_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Reward and failure curves of every experiment, labelled with its policy.

    Written under ``out_dir``: ``reward_curves`` and ``failure_curves``, each
    partitioned by policy for side-by-side comparison. Returns both joined.
    """
    out = out_dir or scratch_folder(spark, "bandit_curves")
    pulls = rewarded(spark, data_dir)
    policies = experiments(spark, data_dir).select(bd.EXP, "policy")
    curves = bd.reward_curves(pulls, warmup_counts(spark, data_dir)).join(policies, bd.EXP)
    curves.select(bd.EXP, "policy", "game", F.col("value").alias("mean_reward")).write.mode(
        "overwrite").partitionBy("policy").parquet(f"{out}/reward_curves")
    written = spark.read.parquet(f"{out}/reward_curves")
    written.select(bd.EXP, "policy", "game",
                   (F.lit(1.0) - F.col("mean_reward")).alias("failure_rate")).write.mode(
        "overwrite").partitionBy("policy").parquet(f"{out}/failure_curves")
    return spark.read.parquet(f"{out}/reward_curves").select(
        bd.EXP, "policy", "game", "mean_reward",
        (F.lit(1.0) - F.col("mean_reward")).alias("failure_rate"))


def best_arm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each arm is the best of its experiment, with its label, plays and mean reward."""
    arms = configured_arms(spark, data_dir)
    labels = arms.dropDuplicates([bd.EXP, "arm"]).select(bd.EXP, "arm", "label")
    return (bd.best_arms(_stats(spark, data_dir)).join(labels, [bd.EXP, "arm"], "left")
            .select(bd.EXP, "arm", "label", "n_played", "mean_reward", "p_best"))


def policy_replay_job(spark: SparkSession, data_dir: str, c: float = EPSILON_C,
                      seed: int = SEED) -> DataFrame:
    """Plays and mean reward of each policy replayed on the logged rewards of every experiment."""
    return bd.policy_replay(rewarded(spark, data_dir), experiments(spark, data_dir), c, seed)


def outcome_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five quantiles of the raw outcomes of every arm, to judge the threshold that makes rewards of them.

    Written under ``out_dir``: ``sketches``, one for each arm, and
    ``policy_quantiles``, the same quantiles over all pulls of a policy's experiments, merged from them.
    """
    out = out_dir or scratch_folder(spark, "outcome_quantiles")
    pulls = pl.distinct_pulls(pull_log(spark, data_dir)).where(F.col("outcome").isNotNull())
    policies = broadcast_if_small(experiments(spark, data_dir).select(bd.EXP, "policy"), oc.MAX_BROADCAST_ARMS)
    oc.outcome_sketches(pulls).join(policies, bd.EXP, "left").write.mode("overwrite").parquet(f"{out}/sketches")
    sketches = spark.read.parquet(f"{out}/sketches")
    oc.with_quantiles(oc.merge_sketches(sketches, "policy")).write.mode("overwrite").parquet(f"{out}/policy_quantiles")
    return oc.with_quantiles(sketches.select(bd.EXP, "arm", "policy", "n_played", "outcomes"))


def reward_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each arm's share of rewards most likely shifted, and whether the shift is more than chance."""
    return oc.change_points(rewarded(spark, data_dir))
