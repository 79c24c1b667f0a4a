"""Steps that look at every base of a read, against plain Python on bases made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from cohortseq.operators import bias

ALIGNMENTS = "sample_id string, read_group string, read_name string, flag int, chrom string, pos long, mapq int, cigar string, mate_chrom string, mate_pos long, tlen long, seq string, qual string"
PAIRED = str.maketrans("ACGTacgt", "TGCAtgca")


@pytest.fixture(scope="module")
def cohort(spark):
    """(reference, reads as (start, flag, bases, qualities), genome, alignments)."""
    rng = random.Random(8)
    ref = "".join(rng.choices("ACGTN", [30, 30, 30, 30, 1], k=3000))
    reads = []
    for i in range(60):
        start = rng.randrange(2900)
        seq = "".join(rng.choice("ACGTN") if rng.random() < 0.1 else b for b in ref[start:start + 100])
        reads.append((start, rng.choice([0, 16, 128, 144]), seq, "".join(rng.choices("#5?I", k=len(seq)))))
    genome = spark.createDataFrame([("chr1", s, s + 1000, ref[s:s + 1000]) for s in (0, 1000, 2000)], "chrom string, start long, end long, seq string")
    rows = [("S", "G", f"r{i}", flag, "chr1", start + 1, 60, f"{len(seq)}M", "=", 1, 0, seq, qual) for i, (start, flag, seq, qual) in enumerate(reads)]
    return ref, reads, genome, spark.createDataFrame(rows, ALIGNMENTS)


def jvm_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_substitution_totals(cohort):
    ref, reads, genome, alignments = cohort
    seen = sum(
        "N" not in ref[start + i - 1:start + i + 2] and seq[i] != "N" and ord(qual[i]) >= 53 and (start + i) % 1000 not in (0, 999)
        for start, _, seq, qual in reads for i in range(1, len(seq) - 1)
    )
    rows = bias.substitution_rates(alignments, genome).collect()
    assert sum({r["stratum"][:3]: r["total"] for r in rows}.values()) == seen
