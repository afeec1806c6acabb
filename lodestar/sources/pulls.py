"""The bandit pull log: repeated deliveries removed, lost outcomes set aside.

A pull is delivered at least once; copies share their event_id and are
identical, so any copy serves. A pull whose outcome was lost keeps its place
in the play order but carries no reward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

REWARD_THRESHOLD = 0.2


def distinct_pulls(log: DataFrame) -> DataFrame:
    """One row per event_id."""
    return log.dropDuplicates(["event_id"])


def binary_reward(outcome: Column, threshold: float = REWARD_THRESHOLD) -> Column:
    """0.0 below ``threshold``, 1.0 at or above it, null when the outcome is null."""
    t = F.lit(float(threshold))
    return F.when(outcome < t, F.lit(0.0)).when(outcome >= t, F.lit(1.0))


def binarize_rewards(log: DataFrame, threshold: float = REWARD_THRESHOLD) -> DataFrame:
    """(event_id, experiment_id, step, arm, reward) for every distinct pull."""
    return distinct_pulls(log).select("event_id", "experiment_id", "step", "arm",
                                      binary_reward(F.col("outcome"), threshold).alias("reward"))


def rewarded_pulls(log: DataFrame, threshold: float = REWARD_THRESHOLD) -> DataFrame:
    """(event_id, experiment_id, step, arm, reward) of distinct pulls with an outcome."""
    return (distinct_pulls(log).where(F.col("outcome").isNotNull())
            .select("event_id", "experiment_id", "step", "arm",
                    binary_reward(F.col("outcome"), threshold).alias("reward")))


def lost_outcomes(log: DataFrame) -> DataFrame:
    """Distinct pulls whose outcome was lost, as logged."""
    return distinct_pulls(log).where(F.col("outcome").isNull())


def repeated_deliveries(log: DataFrame) -> DataFrame:
    """(event_id, copies) of the pulls that were delivered more than once."""
    return log.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def delivery_report(log: DataFrame) -> dict[str, int]:
    """Rows, distinct pulls and lost outcomes of a pull log, from one aggregation."""
    per_event = log.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("outcome").isNull().cast("int")).alias("lost"))
    row = per_event.agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("pulls"),
                        F.sum("lost").alias("lost")).first()
    rows, pulls = int(row["rows"] or 0), int(row["pulls"] or 0)
    return {"rows": rows, "pulls": pulls, "repeats": rows - pulls, "lost": int(row["lost"] or 0)}
