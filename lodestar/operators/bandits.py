"""Multi-armed-bandit decisions and curves over logged pulls.

The input is a log of many experiments, ``(experiment_id, step, arm, reward)``
with rewards in [0, 1] and ``step`` giving the play order. Arm state is an
aggregate of the log, so every decision rule below (epsilon-greedy, UCB1 and
Thompson sampling, with an initial pull of every arm first) is a keyed
aggregation plus a per-experiment pick over that experiment's few arms.

The trial number of an experiment is ``j = pulls - arms + 1``: play starts
counting after each arm has had its warm-up pull.

Running quantities along the play order (curves, cumulative posteriors,
replays) use block-wise running totals, so one very long experiment is spread
over many tasks instead of one window partition. Random choices come from
keyed hashes and keyed generators, so a seed gives the same decisions however
the data is partitioned or retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from lodestar.functions import best_of, replay
from lodestar.functions.draws import beta_sample
from lodestar.functions.keyed_random import keyed_seed, keyed_uniform
from lodestar.functions.lineage import materialize
from lodestar.functions.ordering import running_totals

EXP = "experiment_id"
DEFAULT_ALPHA = 0.5
_BLOCKS_AHEAD = 15  # of each arm's rewards, in a round of a replay


def experiment_arms(pulls: DataFrame, configured: DataFrame | None = None) -> DataFrame:
    """(experiment_id, arm): configured arms plus every arm that was pulled."""
    arms = pulls.select(EXP, "arm")
    if configured is not None:
        arms = arms.unionByName(configured.select(EXP, "arm"))
    return arms.distinct()


def arm_stats(pulls: DataFrame, configured: DataFrame | None = None) -> DataFrame:
    """(experiment_id, arm, n_played, reward_sum, mean_reward); unplayed arms get 0 and 0.0."""
    played = pulls.groupBy(EXP, "arm").agg(F.count(F.lit(1)).alias("n_played"),
                                           F.sum("reward").alias("reward_sum"))
    return (experiment_arms(pulls, configured).join(played, [EXP, "arm"], "left")
            .select(EXP, "arm",
                    F.coalesce("n_played", F.lit(0)).cast("long").alias("n_played"),
                    F.coalesce("reward_sum", F.lit(0.0)).cast("double").alias("reward_sum"),
                    F.coalesce(F.try_divide(F.col("reward_sum"), F.col("n_played")),
                               F.lit(0.0)).alias("mean_reward")))


def experiment_summary(stats: DataFrame) -> DataFrame:
    """Per experiment: n_arms, pulls, trial number j, lowest unplayed arm and best-mean arm."""
    return stats.groupBy(EXP).agg(
        F.count(F.lit(1)).alias("n_arms"),
        F.sum("n_played").alias("pulls"),
        F.min(F.when(F.col("n_played") == 0, F.col("arm"))).alias("first_unplayed"),
        F.max_by("arm", F.struct(F.col("mean_reward"), -F.col("arm"))).alias("best_arm"),
    ).withColumn("j", F.col("pulls") - F.col("n_arms") + 1)


def warmup_arms(stats: DataFrame) -> DataFrame:
    """(experiment_id, arm, position): unplayed arms in the order they will be served."""
    order = Window.partitionBy(EXP).orderBy("arm")
    return (stats.where(F.col("n_played") == 0)
            .select(EXP, "arm", F.row_number().over(order).cast("int").alias("position")))


def epsilon_greedy(stats: DataFrame, c: float = 16.0, seed: int = 0) -> DataFrame:
    """(experiment_id, arm, epsilon, explored): the next arm under decaying epsilon-greedy.

    An unplayed arm is served first (epsilon null). Otherwise with probability
    epsilon = min(1, c / j) an arm is drawn uniformly among all arms, else the
    best mean wins, ties to the lowest arm.
    """
    summary = experiment_summary(stats)
    indexed = stats.select(EXP, "arm", F.row_number().over(
        Window.partitionBy(EXP).orderBy("arm")).alias("arm_index"))
    epsilon = F.least(F.lit(1.0), F.try_divide(F.lit(float(c)), F.col("j").cast("double")))
    decided = summary.select(
        EXP, "first_unplayed", "best_arm",
        F.when(F.col("first_unplayed").isNull(), epsilon).alias("epsilon"),
        (F.floor(keyed_uniform(seed, "epsilon-pick", EXP, "pulls") * F.col("n_arms")) + 1)
        .alias("arm_index"),
        keyed_uniform(seed, "epsilon-explore", EXP, "pulls").alias("_u"))
    decided = decided.withColumn(
        "explored", F.coalesce(F.col("_u") < F.col("epsilon"), F.lit(False)))
    joined = decided.join(indexed.withColumnRenamed("arm", "drawn_arm"), [EXP, "arm_index"], "left")
    arm = (F.when(F.col("first_unplayed").isNotNull(), F.col("first_unplayed"))
           .when(F.col("explored"), F.col("drawn_arm"))
           .otherwise(F.col("best_arm")))
    return joined.select(EXP, arm.cast("int").alias("arm"), "epsilon", "explored")


def _fully_played(stats: DataFrame) -> DataFrame:
    summary = experiment_summary(stats).where(F.col("first_unplayed").isNull())
    return stats.join(summary.select(EXP, "j", "pulls"), EXP)


def ucb1(stats: DataFrame, alphas: DataFrame | None = None,
         default_alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """(experiment_id, arm, ucb, chosen) for experiments whose arms are all played.

    ucb = mean + alpha * sqrt(2 ln j / n_played); alpha comes from
    ``alphas(experiment_id, ucb_alpha)`` or defaults to ``default_alpha``.
    """
    scored = _fully_played(stats)
    if alphas is not None:
        scored = scored.join(alphas.select(EXP, "ucb_alpha"), EXP, "left")
    else:
        scored = scored.withColumn("ucb_alpha", F.lit(None).cast("double"))
    alpha = F.coalesce(F.col("ucb_alpha"), F.lit(float(default_alpha)))
    ucb = F.col("mean_reward") + alpha * F.sqrt(
        F.lit(2.0) * F.log(F.col("j").cast("double")) / F.col("n_played").cast("double"))
    order = Window.partitionBy(EXP).orderBy(F.desc("ucb"), F.asc("arm"))
    return (scored.withColumn("ucb", ucb)
            .select(EXP, "arm", "ucb", (F.row_number().over(order) == 1).alias("chosen")))


def thompson_posterior(pulls: DataFrame, configured: DataFrame | None = None,
                       update: str = "conjugate") -> DataFrame:
    """(experiment_id, arm, alpha, beta) of each arm's Beta posterior from a Beta(1, 1) prior.

    ``conjugate``: 1 + sum of rewards, 1 + sum of (1 - reward).
    ``cumulative``: every pull re-adds the arm's running totals, so the t-th
    pull of an arm adds S_t and F_t, its rewards and failures so far.
    """
    if update == "conjugate":
        stats = arm_stats(pulls, configured)
        return stats.select(EXP, "arm", (F.lit(1.0) + F.col("reward_sum")).alias("alpha"),
                            (F.lit(1.0) + F.col("n_played") - F.col("reward_sum")).alias("beta"))
    if update != "cumulative":
        raise ValueError(f"unknown update {update!r}")
    steps = pulls.select(EXP, "arm", "step", "event_id", "reward",
                         (F.lit(1.0) - F.col("reward")).alias("failure"))
    run = running_totals(steps, [EXP, "arm"], "step", ["reward", "failure"],
                         tie_cols=["event_id"], count_col="_t")
    sums = run.groupBy(EXP, "arm").agg(F.sum("reward_cum").alias("s"),
                                       F.sum("failure_cum").alias("f"))
    return (experiment_arms(pulls, configured).join(sums, [EXP, "arm"], "left")
            .select(EXP, "arm", (F.lit(1.0) + F.coalesce("s", F.lit(0.0))).alias("alpha"),
                    (F.lit(1.0) + F.coalesce("f", F.lit(0.0))).alias("beta")))


def thompson_sample(posterior: DataFrame, stats: DataFrame, seed: int = 0) -> DataFrame:
    """(experiment_id, arm, alpha, beta, theta, chosen) for experiments whose arms are all played.

    theta is one Beta(alpha, beta) draw per arm, seeded by (seed, experiment,
    pulls so far, arm); the largest theta is chosen, ties to the lowest arm.
    """
    played = _fully_played(stats).select(EXP, "arm", "pulls")
    draws = (posterior.join(played, [EXP, "arm"])
             .withColumn("theta", beta_sample(F.col("alpha"), F.col("beta"),
                                              keyed_seed(seed, "thompson", EXP, "pulls", "arm"))))
    order = Window.partitionBy(EXP).orderBy(F.desc("theta"), F.asc("arm"))
    return draws.select(EXP, "arm", "alpha", "beta", "theta",
                        (F.row_number().over(order) == 1).alias("chosen"))


def reward_curves(pulls: DataFrame, warmup: DataFrame | None = None,
                  complement: bool = False) -> DataFrame:
    """(experiment_id, game, value): running mean of reward (or of 1 - reward) after warm-up.

    Pulls are numbered t = 1, 2, ... in step order; the mean over pulls 1..t
    includes the warm-up pulls, and game = t - warmup keeps the rows with
    game > 0. ``warmup(experiment_id, warmup)`` defaults to 0 per experiment.
    """
    value = (F.lit(1.0) - F.col("reward")) if complement else F.col("reward")
    steps = pulls.select(EXP, "step", "event_id", value.alias("v"))
    run = running_totals(steps, [EXP], "step", ["v"], tie_cols=["event_id"], count_col="t")
    if warmup is not None:
        run = run.join(warmup.select(EXP, "warmup"), EXP, "left")
    else:
        run = run.withColumn("warmup", F.lit(0))
    game = F.col("t") - F.coalesce(F.col("warmup"), F.lit(0))
    return (run.withColumn("game", game.cast("long")).where(F.col("game") > 0)
            .select(EXP, "game", (F.col("v_cum") / F.col("t")).alias("value")))


def regret_curves(pulls: DataFrame) -> DataFrame:
    """(experiment_id, t, best_mean, cumulative_regret, average_regret) at every pull.

    The benchmark is the best arm's mean reward over the whole log of its
    experiment, mu*. After pulls 1..t (step order, warm-up included) the
    cumulative regret is t * mu* minus the reward obtained, and the average
    regret divides it by t. A policy that finds the best arm early flattens
    the cumulative curve; one that keeps exploring grows it linearly.
    """
    best = (pulls.groupBy(EXP, "arm").agg(F.avg("reward").alias("mean"))
            .groupBy(EXP).agg(F.max("mean").alias("best_mean")))
    steps = pulls.select(EXP, "step", "event_id", F.col("reward").alias("r"))
    run = running_totals(steps, [EXP], "step", ["r"], tie_cols=["event_id"], count_col="t")
    regret = F.col("t") * F.col("best_mean") - F.col("r_cum")
    return (run.join(best, EXP)
            .select(EXP, F.col("t").cast("long").alias("t"), "best_mean",
                    regret.alias("cumulative_regret"),
                    (regret / F.col("t")).alias("average_regret")))


def ucb1_replay(pulls: DataFrame, configured: DataFrame | None = None,
                alphas: DataFrame | None = None,
                default_alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """(experiment_id, step, logged_arm, replay_arm, matched) at every pull where UCB1 applies.

    For pull t, arm state comes from pulls 1..t-1 only; a pull is replayed
    once every arm of its experiment has been pulled before it.
    """
    numbered = running_totals(pulls.select(EXP, "step", "event_id", "arm", "reward"),
                              [EXP], "step", [], tie_cols=["event_id"], count_col="t")
    arms = experiment_arms(pulls, configured)
    n_arms = arms.groupBy(EXP).agg(F.count(F.lit(1)).alias("n_arms"))
    grid = (numbered.join(arms.withColumnRenamed("arm", "cand"), EXP)
            .select(EXP, "t", "step", "event_id", "arm", "cand",
                    (F.col("arm") == F.col("cand")).cast("long").alias("ind"),
                    F.when(F.col("arm") == F.col("cand"), F.col("reward"))
                    .otherwise(F.lit(0.0)).alias("rew")))
    run = running_totals(grid, [EXP, "cand"], "t", ["ind", "rew"], count_col="_k")
    before = run.select(EXP, "t", "step", "arm", "cand",
                        (F.col("ind_cum") - F.col("ind")).alias("n_before"),
                        (F.col("rew_cum") - F.col("rew")).alias("s_before"))
    before = before.join(n_arms, EXP)
    if alphas is not None:
        before = before.join(alphas.select(EXP, "ucb_alpha"), EXP, "left")
    else:
        before = before.withColumn("ucb_alpha", F.lit(None).cast("double"))
    alpha = F.coalesce(F.col("ucb_alpha"), F.lit(float(default_alpha)))
    j = (F.col("t") - 1 - F.col("n_arms") + 1).cast("double")
    n = F.col("n_before").cast("double")
    ucb = (F.try_divide(F.col("s_before"), n)
           + alpha * F.sqrt(F.try_divide(F.lit(2.0) * F.log(j), n)))
    per_pull = before.withColumn("ucb", ucb).groupBy(EXP, "t", "step", "arm").agg(
        F.min("n_before").alias("_min_n"),
        F.max_by("cand", F.struct(F.col("ucb"), -F.col("cand"))).alias("replay_arm"))
    return (per_pull.where(F.col("_min_n") >= 1)
            .select(EXP, "step", F.col("arm").alias("logged_arm"),
                    F.col("replay_arm").cast("int").alias("replay_arm"),
                    (F.col("replay_arm") == F.col("arm")).alias("matched")))


def policy_comparison(pulls: DataFrame, experiments: DataFrame) -> DataFrame:
    """(policy, n_experiments, n_pulls, mean_reward, mean_experiment_reward)."""
    per_exp = pulls.groupBy(EXP).agg(F.count(F.lit(1)).alias("n"), F.sum("reward").alias("s"))
    return (per_exp.join(experiments.select(EXP, "policy"), EXP)
            .groupBy("policy")
            .agg(F.count(F.lit(1)).alias("n_experiments"),
                 F.sum("n").cast("long").alias("n_pulls"),
                 (F.sum("s") / F.sum("n")).alias("mean_reward"),
                 F.avg(F.col("s") / F.col("n")).alias("mean_experiment_reward")))


def best_arms(stats: DataFrame) -> DataFrame:
    """``stats`` with p_best, the probability that the arm has the highest rate of its experiment.

    Rates are independent with the posterior Beta(1 + rewards, 1 + failures).
    A task holds one row for each arm of an experiment, whatever its number of pulls.
    """
    columns = ", ".join(f"{name} {kind}" for name, kind in stats.dtypes)
    return stats.groupBy(EXP).applyInPandas(best_of.with_chance, f"{columns}, p_best double")


def policy_replay(pulls: DataFrame, experiments: DataFrame, c: float = 16.0, seed: int = 0,
                  default_alpha: float = DEFAULT_ALPHA, block_size: int = 1 << 16) -> DataFrame:
    """(experiment_id, policy, n_played, mean_reward) of each policy replayed on 0/1 rewards.

    An arm's k-th play yields its k-th logged reward, and a replay ends when the
    chosen arm has none left. Experiments without pulls have no arms and no rows.
    Each arm's rewards are packed in blocks of ``block_size`` plays. A round
    replays every experiment on the next few blocks of each arm and keeps plays,
    reward sums and random state for the next one, so what a task holds does not
    grow with an experiment's pulls.
    """
    entry = F.struct("t", F.col("reward").cast("int").cast("string").alias("reward"))
    packed = materialize(
        running_totals(pulls, [EXP, "arm"], "step", [], ["event_id"])
        .groupBy(EXP, "arm", F.floor((F.col("t") - 1) / block_size).alias("block"))
        .agg(F.array_join(F.array_sort(F.collect_list(entry))["reward"], "").alias("rewards")))
    totals = packed.groupBy(EXP, "arm").agg(F.sum(F.length("rewards")).alias("total"))
    arms = totals.groupBy(EXP).agg(F.array_sort(F.collect_list(F.struct("arm", "total"))).alias("_arms"))
    none = F.transform("_arms", lambda _: F.lit(0).cast("long"))
    state = materialize(
        arms.join(experiments.select(EXP, "ucb_alpha"), EXP, "left")
        .select(EXP, F.explode(F.array(*[F.lit(p) for p in replay.POLICIES])).alias("policy"),
                F.coalesce("ucb_alpha", F.lit(float(default_alpha))).alias("ucb_alpha"),
                F.col("_arms.arm").alias("arms"), F.col("_arms.total").alias("totals"),
                none.alias("plays"), none.alias("sums"), F.lit("").alias("draws"), F.lit(True).alias("running")))
    schema = ", ".join(f"{name} {kind}" for name, kind in state.dtypes)
    while not (running := state.where("running")).isEmpty():
        block = F.floor(F.col("_arm.plays") / block_size)
        wanted = (running.select(EXP, "policy", F.explode(F.arrays_zip("arms", "plays")).alias("_arm"))
                  .select(EXP, "policy", F.col("_arm.arms").alias("arm"),
                          F.explode(F.sequence(block, block + _BLOCKS_AHEAD)).alias("block")))
        rewards = (wanted.join(packed, [EXP, "arm", "block"])
                   .select(F.col(EXP).alias("_of"), F.col("policy").alias("_by"), "arm", "block", "rewards")
                   .groupBy("_of", "_by"))
        after = running.groupBy(EXP, "policy").cogroup(rewards).applyInPandas(
            lambda run, found: replay.continue_replay(run, found, block_size, c, seed), schema)
        state = materialize(after.union(state.where("NOT running")))
    n_played, total = (F.aggregate(name, F.lit(0).cast("long"), lambda a, b: a + b) for name in ("plays", "sums"))
    return state.select(EXP, "policy", n_played.alias("n_played"), (total / n_played).alias("mean_reward"))


def next_arm(pulls: DataFrame, configured: DataFrame | None, experiments: DataFrame,
             c: float = 16.0, seed: int = 0, stats: DataFrame | None = None) -> DataFrame:
    """(experiment_id, policy, next_arm, warmup): each experiment's next arm under its policy."""
    stats = stats if stats is not None else arm_stats(pulls, configured)
    settings = experiments.select(EXP, "policy", "ucb_alpha")
    summary = experiment_summary(stats).join(settings, EXP)
    eps = epsilon_greedy(stats.join(settings.where(F.col("policy") == "epsilon_greedy"),
                                    EXP, "left_semi"), c, seed)
    ucb = ucb1(stats.join(settings.where(F.col("policy") == "ucb1"), EXP, "left_semi"),
               settings)
    post = thompson_posterior(pulls, configured).join(
        settings.where(F.col("policy") == "thompson"), EXP, "left_semi")
    ts = thompson_sample(post, stats, seed)
    picks = (eps.where(F.col("epsilon").isNotNull()).select(EXP, F.col("arm").alias("pick"))
             .unionByName(ucb.where("chosen").select(EXP, F.col("arm").alias("pick")))
             .unionByName(ts.where("chosen").select(EXP, F.col("arm").alias("pick"))))
    joined = summary.join(picks, EXP, "left")
    warm = F.col("first_unplayed").isNotNull()
    return joined.select(EXP, "policy",
                         F.when(warm, F.col("first_unplayed")).otherwise(F.col("pick"))
                         .cast("int").alias("next_arm"),
                         warm.alias("warmup"))
