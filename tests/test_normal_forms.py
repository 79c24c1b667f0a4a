"""Normal forms of alleles and the odds of recurring copy changes, against their definitions."""

from __future__ import annotations

import itertools
import random

import pytest
from cohortseq.operators.recurrent_changes import chance_of_at_least, recurrent_copy_changes


def test_chance_of_at_least():
    shares = [0.1, 0.5, 0.9, 0.0, 1.0, 0.3]
    for n in range(7):
        want = 0.0
        for happens in itertools.product((0, 1), repeat=6):
            chance = 1.0
            for p, h in zip(shares, happens):
                chance *= p if h else 1 - p
            want += chance * (sum(happens) >= n)
        assert chance_of_at_least(shares, n) == pytest.approx(want, abs=1e-12)


def test_recurrent_copy_changes(spark):
    draw = random.Random(1)
    rows = [(f"t{s}", "chr1", b, 0.9 if b == 7 and s < 9 else draw.choice([0.0, 0.1, -0.5, 0.4, None, 0.0, 0.0])) for s in range(10) for b in range(40)]
    got = recurrent_copy_changes(spark.createDataFrame(rows, "sample_id string, chrom string, start long, log2_ratio double")).toPandas()
    known = [r for r in rows if r[3] is not None]
    changed = {"gain": lambda x: x >= 0.3, "loss": lambda x: x <= -0.3}
    assert len(got) == 2 * len({r[2] for r in known})
    for r in got.itertuples():
        has = changed[r.change]
        share = {s: sum(has(x[3]) for x in known if x[0] == s) / sum(x[0] == s for x in known) for s in {x[0] for x in known}}
        here = [x for x in known if x[2] == r.start]
        assert (r.n_tumors, r.n_changed) == (len(here), sum(has(x[3]) for x in here))
        assert r.p_value == pytest.approx(chance_of_at_least([share[x[0]] for x in here], r.n_changed))
        own = list(got.p_value[got.change == r.change])
        assert r.q_value == pytest.approx(min(p * len(own) / sum(q <= p for q in own) for p in own if p >= r.p_value))
    assert got.sort_values("p_value").iloc[0].start == 7
