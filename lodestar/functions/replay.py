"""Replay of bandit policies on logged rewards.

A policy's next choice depends on all its earlier ones, so one replay is a
sequential loop. It runs inside a task for one experiment and policy, over the
next 0/1 rewards of each arm, packed to one character each. Where an arm needs
more, the replay stops and its state goes on to the next round.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Executors need not have this package installed: ship the functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POLICIES = ("epsilon_greedy", "ucb1", "thompson")

Choice = Callable[[int, list[int], list[int]], int]


def _first_highest(scores: list[float]) -> int:
    return scores.index(max(scores))


def chooser(policy: str, alpha: float, c: float, rng: np.random.Generator) -> Choice:
    """The rule that picks an arm from the trial number, the plays and the reward sums so far."""
    def best_mean(plays, sums):
        return _first_highest([s / n for s, n in zip(sums, plays)])

    def epsilon_greedy(j, plays, sums):
        if rng.random() < min(1.0, c / j):
            return int(rng.integers(len(plays)))
        return best_mean(plays, sums)

    def ucb1(j, plays, sums):
        return _first_highest([s / n + alpha * math.sqrt(2.0 * math.log(j) / n) for s, n in zip(sums, plays)])

    def thompson(j, plays, sums):
        return _first_highest([rng.beta(1 + s, 1 + n - s) for s, n in zip(sums, plays)])

    return {"epsilon_greedy": epsilon_greedy, "ucb1": ucb1, "thompson": thompson}[policy]


def play(plays: list[int], sums: list[int], totals: list[int], first: list[int], rewards: list[str],
         choose: Choice) -> bool:
    """Play every arm once, then by ``choose``; updates ``plays`` and ``sums``.

    ``rewards`` holds each arm's rewards from its ``first`` on. True when an arm
    needs later ones, False when the chosen arm has had all of its ``totals``.
    """
    ends = [start + len(arm) for start, arm in zip(first, rewards)]
    if not any(plays):
        plays[:] = [1] * len(rewards)
        sums[:] = [int(arm[0]) for arm in rewards]
    if any(n == end < total for n, end, total in zip(plays, ends, totals)):
        return True
    trial = sum(plays) - len(plays) + 1
    while True:
        arm = choose(trial, plays, sums)
        if plays[arm] == totals[arm]:
            return False
        sums[arm] += rewards[arm][plays[arm] - first[arm]] == "1"
        plays[arm] += 1
        trial += 1
        if plays[arm] == ends[arm] < totals[arm]:
            return True


def continue_replay(state: pd.DataFrame, packed: pd.DataFrame, block_size: int, c: float, seed: int) -> pd.DataFrame:
    """The state of one experiment and policy after the packed rewards (arm, block, rewards)."""
    run = state.iloc[0]
    plays, sums, totals = ([int(x) for x in run[name]] for name in ("plays", "sums", "totals"))
    arms = packed.sort_values(["arm", "block"]).groupby("arm")["rewards"].agg("".join)
    rng = np.random.default_rng([seed, int(run["experiment_id"]) % (1 << 64), POLICIES.index(run["policy"])])
    if run["draws"]:
        rng.bit_generator.state = json.loads(run["draws"])
    running = play(plays, sums, totals, [n // block_size * block_size for n in plays],
                   [arms.get(arm, "") for arm in run["arms"]], chooser(run["policy"], float(run["ucb_alpha"]), c, rng))
    return state.assign(plays=[plays], sums=[sums], draws=json.dumps(rng.bit_generator.state), running=running)
