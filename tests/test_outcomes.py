"""Outcome quantiles, reward shifts, silences, distinct items, factors and published counts."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir, sql_rows
from lodestar.operators import factors, outcomes
from lodestar.plans import bandits as pb
from lodestar.plans import sketch as ps
from lodestar.plans import streams as pt
from lodestar.streaming import silence


def test_outcome_quantiles(spark, out_dir):
    logged = {}
    for e, arm, outcome in sql_rows(data_dir("sf0.01"), "SELECT experiment_id, arm, outcome FROM (SELECT DISTINCT * FROM pull_log) p WHERE outcome IS NOT NULL"):
        logged.setdefault((e, arm), []).append(outcome)
    got = pb.outcome_quantiles(spark, data_dir("sf0.01"), out_dir).collect()
    assert {(r.experiment_id, r.arm) for r in got} == logged.keys()
    for r in got:
        own = sorted(logged[r.experiment_id, r.arm])
        assert r.n_played == len(own)
        for s in outcomes.SHARES:
            value = r[f"q{round(100 * s)}"]
            assert value in own
            assert bisect_left(own, value) <= (s + 0.01) * len(own) and len(own) - bisect_right(own, value) <= (1.01 - s) * len(own)
    policies = spark.read.parquet(f"{out_dir}/policy_quantiles").collect()
    assert sum(r.n_played for r in policies) == sum(map(len, logged.values()))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reward_shifts(spark, folder):
    assert_matches_sql(pb.reward_change_points(spark, data_dir(folder)), data_dir(folder), pb.REWARD_SHIFTS_SQL)


def test_reward_shift_of_a_long_arm(spark):
    rng = random.Random(2)  # made-up rewards: one in five, then one in two
    rewards = [float(rng.random() < (0.2 if k < 700 else 0.5)) for k in range(1500)]
    pulls = spark.createDataFrame([(k, 1, 3 * k, 1, r) for k, r in enumerate(rewards)] + [(9000, 1, 5, 2, 1.0)],
                                  "event_id BIGINT, experiment_id BIGINT, step BIGINT, arm INT, reward DOUBLE")
    row, = outcomes.change_points(pulls, block_size=100).collect()
    assert row.arm == 1 and row.shifted and abs(row.change_step / 3 - 700) < 100


def test_silences_across_restarts(spark, tmp_path):
    hours = {1: [0, 24, 49, 100], 2: [0, 1], 3: [90]}
    late = {1: [70], 2: [30, 30], 3: []}

    def land(name, times):
        rows = [(e, h) for e, all_hours in times.items() for h in all_hours]
        at = F.timestamp_add("HOUR", F.col("h").cast("int"), F.lit("2026-03-01 00:00:00").cast("timestamp_ntz"))
        (spark.createDataFrame(rows, "experiment_id BIGINT, h INT").select("experiment_id", at.alias("logged_at")).coalesce(1)
         .write.parquet(f"{tmp_path}/landing/{name}"))

    def run():
        found = silence.run_silence_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/out").collect()
        hour = lambda t: t and (t.day - 1) * 24 + t.hour
        return sorted((r.experiment_id, hour(r.silent_since), hour(r.resumed_at)) for r in found)

    land("a", hours)
    assert run() == [(1, 24, 49), (1, 49, 100), (2, 1, None)]
    land("b", late)
    corrected = [(1, 24, 49), (1, 70, 100), (2, 1, 30), (2, 30, None)]
    assert run() == sorted(corrected)
    assert run() == sorted(corrected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_silences_match_sql(spark, folder, out_dir):
    assert_matches_sql(pt.silent_experiments(spark, data_dir(folder), out_dir), data_dir(folder), pt.SILENCES_SQL)


def test_distinct_items_by_range(spark, out_dir):
    days = {}
    for name, item in sql_rows(data_dir("sf0.01"), f"SELECT DISTINCT split_part(file_name, '/', 2), item FROM ({ps.VALID_ITEMS_SQL}) v"):
        days.setdefault(name, set()).add(item)
    got = {(str(r.first_day), str(r.last_day)): r.n_items for r in ps.distinct_items_by_range(spark, data_dir("sf0.01"), out_dir).collect()}
    names = sorted(days)
    for i, first in enumerate(names):
        seen = set()
        for last in names[i:]:
            seen |= days[last]
            assert abs(got.pop((first, last)) - len(seen)) <= max(1, len(seen) / 20)
    assert not got


def loss(views, x, y):
    product = x @ y.T
    errors = np.where(views, 2 * (1 - product) ** 2, product**2).sum()
    return errors + 0.1 * ((views.sum(1) * (x**2).sum(1)).sum() + (views.sum(0) * (y**2).sum(1)).sum())


def test_factors_minimize_the_loss(spark):
    rng = np.random.default_rng(1)
    views = rng.random((60, 25)) < rng.choice([0.05, 0.5], (60, 1)) * rng.choice([0.4, 1.2], (1, 25))
    views = views[views.any(1)][:, views[views.any(1)].any(0)]
    cells = spark.createDataFrame([(int(v) * 10**12, int(i)) for v, i in zip(*np.nonzero(views))], "viewer_id BIGINT, show_id BIGINT")
    found = {(r.side, r.id): r.factors for r in factors.learn_factors(cells).collect()}
    x = np.array([found["viewer", v * 10**12] for v in range(views.shape[0])])
    y = np.array([found["show", i] for i in range(views.shape[1])])
    a, b = rng.normal(size=x.shape) / 3, rng.normal(size=y.shape) / 3

    def solved(rows, other):
        return np.array([np.linalg.solve((other * (1 + r)[:, None]).T @ other + 0.1 * r.sum() * np.eye(10), other.T @ (2.0 * r)) for r in rows])

    for _ in range(30):
        a = solved(views.astype(float), b)
        b = solved(views.T.astype(float), a)
    assert loss(views, x, y) <= 1.02 * loss(views, a, b)


def test_outdated_counts(spark, tmp_path):
    lines = ["7", "007 x", "-3", "oops", "7", "5"]
    spark.createDataFrame([(x,) for x in lines], "line STRING").coalesce(1).write.option("compression", "gzip").text(f"{tmp_path}/feed")
    spark.createDataFrame([("7\t1",), ("-3\t1",)], "line STRING").write.option("compression", "gzip").text(f"{tmp_path}/counts")
    assert sorted(map(tuple, ps.outdated_counts(spark, f"{tmp_path}/feed", f"{tmp_path}/counts").collect())) == [(5, 0, 1, 1), (7, 1, 3, 2)]


def test_residual_table_of_several_heavy_items(spark, tmp_path):
    # items that are congruent modulo the hash modulus share all their cells, so the estimates are too high
    counts = {item + k * 123457: n for item, n in enumerate(range(11_000, 17_000, 1_500), 1) for k, n in ((0, n), (1, 40 * item))}
    rows = spark.createDataFrame(list(counts.items()), "item BIGINT, n INT")
    (rows.select(F.explode(F.sequence(F.lit(1), "n")).alias("line_no"), F.col("item").cast("string").alias("line"))
     .select(F.lit("feed/2026-03-01/a.gz").alias("file_name"), "line_no", "line", F.lit("2026-03-01").cast("timestamp").alias("written_at"))
     .write.parquet(f"{tmp_path}/stream_lines.parquet"))
    table = sorted(ps.residual_qq(spark, str(tmp_path)).collect())
    assert [r.rank for r in table] == [1, 2, 3, 4]
    assert [r.sample for r in table] == sorted(r.sample for r in table) and abs(sum(r.sample for r in table)) < 1e-9
    assert all(r.lower <= r.line <= r.upper for r in table)
