"""How the raw outcomes of bandit arms are spread, and when an arm's reward level shifted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from lodestar.functions.lineage import broadcast_if_small, materialize
from lodestar.functions.ordering import running_totals

SHARES = (0.10, 0.25, 0.50, 0.75, 0.90)
SKETCH_SIZE = 1_000  # ranks are right to about 0.3% of an arm's pulls
SHIFT_LIMIT = 1.358  # exceeded by one arm of constant level in twenty
MAX_BROADCAST_ARMS = 1_000_000
ARM = ["experiment_id", "arm"]


def outcome_sketches(pulls: DataFrame, size: int = SKETCH_SIZE) -> DataFrame:
    """(experiment_id, arm, n_played, outcomes): a mergeable quantile sketch (KLL) of each arm's outcomes."""
    return pulls.groupBy(ARM).agg(F.count(F.lit(1)).alias("n_played"),
                                  F.kll_sketch_agg_double("outcome", F.lit(size)).alias("outcomes"))


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """The sketches of all arms that share ``keys`` merged, without reading their pulls again."""
    return sketches.groupBy(*keys).agg(F.sum("n_played").alias("n_played"), F.kll_merge_agg_double("outcomes").alias("outcomes"))


def with_quantiles(sketches: DataFrame, shares: Sequence[float] = SHARES) -> DataFrame:
    """The sketch column replaced by q10, q25 and so on, each an outcome that was logged."""
    quantiles = [F.kll_sketch_get_quantile_double("outcomes", F.lit(s)).alias(f"q{round(100 * s)}") for s in shares]
    return sketches.select(*[c for c in sketches.columns if c != "outcomes"], *quantiles)


def change_points(pulls: DataFrame, limit: float = SHIFT_LIMIT, block_size: int = 1 << 16) -> DataFrame:
    """The most likely shift of each arm's reward level, from ``pulls(event_id, experiment_id, step, arm, reward)``.

    With S the running sum of an arm's n rewards of 0 or 1, the change comes
    after the pull k with the largest |n * S(k) - k * S(n)|, the first of equal
    ones. ``statistic`` is that distance over its spread for an arm of constant
    level, and ``shifted`` tells whether it exceeds ``limit``. Arms whose rewards
    are all equal have no row. Running sums are taken block by block, so a long
    arm is spread over many tasks.
    """
    pulls = materialize(pulls.select("event_id", *ARM, "step", F.col("reward").cast("long").alias("reward")))
    whole = (pulls.groupBy(ARM).agg(F.count(F.lit(1)).alias("n"), F.sum("reward").alias("won")).where("won > 0 AND won < n"))
    running = running_totals(pulls, ARM, "step", ["reward"], ["event_id"], count_col="t", block_size=block_size)
    k, before = F.col("t") - 1, F.col("reward_cum") - F.col("reward")  # a row is the first pull after a possible change
    distance = F.abs(F.col("n") * before - k * F.col("won"))
    best = (running.join(broadcast_if_small(whole, MAX_BROADCAST_ARMS), ARM).where("t > 1").groupBy(*ARM, "n", "won")
            .agg(F.max(F.struct(distance.alias("distance"), (-k).alias("k"), before.alias("before"), F.col("step"))).alias("b")))
    k, before = -F.col("b.k"), F.col("b.before")
    statistic = F.col("b.distance") / F.sqrt(F.col("n").cast("double") * F.col("won") * (F.col("n") - F.col("won")))
    return best.select(*ARM, F.col("n").alias("n_played"), F.col("b.step").alias("change_step"), (before / k).alias("mean_before"),
                       ((F.col("won") - before) / (F.col("n") - k)).alias("mean_after"), statistic.alias("statistic"),
                       (statistic > limit).alias("shifted"))
