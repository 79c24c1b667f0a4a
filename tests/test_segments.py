"""Change points against every way to cut short series, and planted steps in made-up cohorts."""

from __future__ import annotations

import itertools
import os
import random
import statistics

import numpy as np

from cohortseq.operators import segments


def plain_runs(values, penalty):
    """Tries every set of cuts; exact for the small whole numbers used here."""
    n, found = len(values), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            parts = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + penalty for p in parts)
            found.append((round(cost, 7), k, cuts))
    cuts = min(found)[2]
    return [1 + sum(c <= i for c in cuts) for i in range(n)]


def test_runs_are_optimal():
    draw = random.Random(5)
    for _ in range(300):
        values = [draw.choice([0, 0, 1, 2, 5]) for _ in range(draw.randrange(1, 10))]
        penalty = draw.choice([0, 0.5, 1, 2, 4])
        assert segments.optimal_runs(np.array(values, float), penalty).tolist() == plain_runs(values, penalty), (values, penalty)
    assert segments.optimal_runs(np.zeros(0), 1.0).tolist() == []
    long = segments.optimal_runs(np.repeat([1.0, 2.0], 20_000) + np.random.default_rng(1).normal(0, 0.1, 40_000), 0.4)
    assert long[-1] == 2 and abs(int((long == 1).sum()) - 20_000) <= 2
