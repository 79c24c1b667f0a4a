"""Hard negatives against a comparison of all rows, and what the tree rules out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortseq.llm import hard_negatives as hard
from cohortseq.llm import vectors

SCHEMA = "vec_id long, embedding array<double>, label int, leaf string"


def plain(rows: list[tuple]) -> list[tuple]:
    """All rows are compared with every tenth one."""
    rows = [r for r in rows if None not in r[:3] and None not in r[1] and np.isfinite(r[1]).all()]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    v = np.zeros((len(rows), max(len(r[1]) for r in rows)), int)
    for i, r in enumerate(rows):
        v[i, : len(r[1])] = np.floor(256 * np.array(r[1]))
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        score = v @ v[a]
        order = np.lexsort((ids, -score))
        order = order[order != a]
        for p in order[labels[order] == labels[a]][:5]:
            other = order[(labels[order] != labels[a]) & (80 * score[p] <= 100 * score[order]) & (score[order] <= score[p])][:5]
            want += [(ids[a], ids[p], rank, ids[n], score[p], score[n]) for rank, n in enumerate(other, 1)]
    return sorted(tuple(map(int, w)) for w in want)


def test_negatives_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard, "BLOCK", 100)
    monkeypatch.setattr(hard, "TILE", 7)
    draw = np.random.default_rng(1)
    v = draw.normal(size=(600, 4)) * np.where(draw.random(600) < 0.3, 10, 1)[:, None]
    v[100:350] = v[7]  # many equal vectors
    rows = [(i, x.tolist(), int(draw.integers(3)), "x") for i, x in enumerate(v)]
    rows += [(700, None, 1, "x"), (710, [1.0, None], 1, "x"), (720, [float("nan")] * 4, 1, "x"), (730, [1.0] * 4, None, "x"), (None, [1.0] * 4, 1, "x"), (740, [5.0, 1.0], 1, "x"), (750, [], 2, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert sorted(map(tuple, hard.hard_negatives(table, F.col("vec_id") % 10 == 0).collect())) == plain(rows)


def test_tables_without_rows_or_negatives(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0], 1, None), (1, [1.0, 2.0], 1, None)], SCHEMA)
    assert hard.hard_negatives(one, F.col("vec_id") == 0).count() == 0
    assert hard.hard_negatives(one.limit(0), F.col("vec_id") == 0).count() == 0


def test_far_leaves_are_left_out():
    draw = np.random.default_rng(2)
    rows = np.repeat(draw.normal(size=(40, 8)) * 100, 50, axis=0) + draw.normal(size=(2000, 8))
    tree = hard.Tree(rows[::2])
    leaf, ranges = tree.descend(rows)
    for node, i, j, least, most in ranges:
        tree.ranges.setdefault(node, {})[i, j] = (least, most)
    asks, to = rows[:100], vectors.distances(rows[:100], rows)
    for near, far in ((0, 10), (150, 160)):
        reached = tree.reach(asks, np.full(100, near), np.full(100, far))
        assert reached[np.nonzero((to >= near) & (to <= far))[0], leaf[np.nonzero((to >= near) & (to <= far))[1]]].all()
        assert reached.mean() < 0.35
