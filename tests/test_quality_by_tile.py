"""The profile of flow-cell tiles against plain Python, and the size of what it keeps per tile."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from cohortseq.operators import reads as R

# Made-up reads: lengths around a multiple of the cycles that share a row, a repeated row, and names, mates and qualities missing.
READS = [
    ("s1", 1, "m:1:f:1:1101:5:5 1:N:0", "I" * 10),
    ("s1", 1, "m:1:f:1:1101:6:5", "#" * 11),
    ("s1", 1, "m:1:f:1:1101:6:5", "#" * 11),
    ("s1", 1, "m:1:f:1:1102:6:5", "5A" * 12 + "F"),
    ("s1", 2, "m:1:f:1:1102:6:5", "F"),
    ("s1", None, "m:1:f:1:1102:6:5", "8F8"),
    (None, 1, "m:1:f:1:1102:6:5", "8F"),
    ("s1", 1, "m:1:f:1", "I" * 40),
    ("s1", 1, None, "I" * 40),
    ("s2", 1, "m:1:f:1:1101:5:5", ""),
    ("s2", 1, "m:1:f:1:1101:5:5", None),
]


@pytest.fixture(scope="module")
def profile(spark):
    return R.quality_by_tile(spark.createDataFrame(READS, "sample_id string, mate int, read_name string, qual string"))


def test_each_tile_is_compared_with_the_mean_of_its_cycle(profile):
    tiles, cycles = defaultdict(list), defaultdict(list)
    for sample, mate, name, qual in READS:
        fields = (name or "").split(" ")[0].split(":")
        for cycle, letter in enumerate(qual or "", 1):
            if len(fields) >= 5:
                tiles[sample, mate, fields[4], cycle].append(ord(letter) - 33)
                cycles[sample, mate, cycle].append(ord(letter) - 33)
    mean = lambda values: sum(values) / len(values)
    expected = {k: (mean(v), mean(v) - mean(cycles[k[0], k[1], k[3]])) for k, v in tiles.items()}
    rows = profile.collect()
    assert len(rows) == len(expected)
    assert {tuple(r[:4]): tuple(r[4:]) for r in rows} == {k: pytest.approx(v) for k, v in expected.items()}


def test_neighbouring_cycles_of_a_tile_are_grouped_as_one_row(profile):
    profile.collect()
    made = re.findall(r"Generate (\w+)\(", profile._jdf.queryExecution().optimizedPlan().toString())
    assert made == ["inline", "explode"]  # single cycles become rows last, after all grouping
    assert "split(qual" not in profile._jdf.queryExecution().optimizedPlan().toString()
