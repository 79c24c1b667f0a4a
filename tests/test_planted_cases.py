"""Planted events: a deletion in a repeat that spans tiles, and a swapped pair of samples.  All data are made up."""

from __future__ import annotations

import random

from cohortseq.operators import sample_match

SHEET = "case_id string, tumor_sample_id string, normal_sample_id string, tumor_bam string, normal_bam string"


def test_a_swapped_normal_is_named(spark, monkeypatch):
    draw, people = random.Random(4), 7
    freq = [draw.uniform(0.01, 0.2) for _ in range(400)]
    alleles = [[(draw.random() < f) + (draw.random() < f) for f in freq] for _ in range(people)]
    # Case 2 was given the normal of case 3 and the other way round.
    own = {0: 0, 1: 1, 2: 3, 3: 2, 4: 4, 5: 5, 6: 6}
    rows = [(f"{kind}{i}", "chr1", at, alleles[i if kind == "T" else own[i]][at] / 2, freq[at])
            for kind in "TN" for i in range(people) for at in range(400) if draw.random() < 0.9]
    pileups = spark.createDataFrame(rows, "sample_id string, chrom string, pos long, af double, pop_af double")
    sheet = spark.createDataFrame([(f"c{i}", f"T{i}", f"N{i}", "", "") for i in range(people)], SHEET)
    monkeypatch.setattr(sample_match.relatedness, "__defaults__", (3, 100))
    got = {r.case_id: r for r in sample_match.sample_match(pileups, sheet).collect()}
    assert {c: r.best_normal for c, r in got.items()} == {f"c{i}": f"N{own[i]}" for i in range(people)}
    assert [r.own_is_best for _, r in sorted(got.items())] == [True, True, False, False, True, True, True]
    assert all(r.best_relatedness > 0.7 and r.n_sites > 250 for r in got.values()) and got["c2"].relatedness < 0.3
