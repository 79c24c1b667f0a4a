"""Hand-worked boundaries and properties of single operators."""

from __future__ import annotations

import random
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from cohortseq.operators import copy_number
from cohortseq.operators.intervals import merge_intervals, overlap_join

ALN = StructType([
    StructField("sample_id", StringType()), StructField("read_group", StringType()), StructField("read_name", StringType()),
    StructField("flag", IntegerType()), StructField("chrom", StringType()), StructField("pos", LongType()),
    StructField("mapq", IntegerType()), StructField("cigar", StringType()), StructField("mate_chrom", StringType()),
    StructField("mate_pos", LongType()), StructField("tlen", LongType()), StructField("seq", StringType()),
    StructField("qual", StringType()),
])


def aln(sample, name, flag, chrom, pos, mapq, cigar="10M", seq="ACGTACGTAC", qual="IIIIIIIIII"):
    return (sample, sample, name, flag, chrom, pos, mapq, cigar, "=", pos, 0, seq, qual)


def test_bin_boundaries(spark):
    contigs = spark.createDataFrame([("chr1", 1, 2_500_000), ("chrY", 24, 1_000_000)], "chrom string, chrom_rank int, length long")
    rows = [
        aln("S1", "a", 0, "chr1", 1_000_000, 20),   # start 999,999: bin 0
        aln("S1", "b", 0, "chr1", 1_000_001, 20),   # start 1,000,000: bin 1
        aln("S1", "c", 0, "chr1", 5, 19),           # mapping quality 19: left out
        aln("S1", "d", 1024, "chr1", 5, 60),        # duplicate: left out
        aln("S1", "e", 0, "chrY", 5, 60),           # chrY never counts
    ]
    bins = copy_number.bin_read_counts(spark.createDataFrame(rows, ALN), contigs)
    got = {(r["chrom"], r["start"], r["end"]): r["n_reads"] for r in bins.collect()}
    assert got == {("chr1", 0, 1_000_000): 1, ("chr1", 1_000_000, 2_000_000): 1, ("chr1", 2_000_000, 2_500_000): 0}


def test_binned_overlap_join_equals_naive(spark):
    rng = random.Random(7)
    left = [("chr1", s, s + rng.randint(0, 300)) for s in (rng.randint(0, 5000) for _ in range(150))]
    right = [("chr1", s, s + rng.randint(1, 900)) for s in (rng.randint(0, 5000) for _ in range(60))]
    left += [("chr1", 100, 200), ("chr1", 100, 200)]  # repeated rows stay repeated
    right += [("chr1", 200, 300)]                     # touching is not overlapping
    ldf = spark.createDataFrame(left, "chrom string, start long, end long")
    rdf = spark.createDataFrame(right, "chrom string, start long, end long")
    naive = sorted((a, b, c, d, e) for (_, a, b) in left for (_, d, e) in right if a < e and d < b and a < b and d < e
                   for c in ["chr1"])
    for bin_size in (37, 1000, 100_000):
        got = sorted(
            (r["start"], r["end"], r["r_chrom"], r["r_start"], r["r_end"])
            for r in overlap_join(ldf, rdf, "inner", bin_size=bin_size).collect()
        )
        assert got == naive


def test_merge_intervals_covers_the_same_bases(spark):
    rng = random.Random(3)
    rows = [("s", "chr1", st, st + rng.randint(1, 50)) for st in (rng.randint(0, 2000) for _ in range(200))]
    rows += [("s", "chr1", 10, 20), ("s", "chr1", 20, 30), ("s", "chr1", 10, 20)]
    df = spark.createDataFrame(rows, "interval_set string, chrom string, start long, end long")
    merged = sorted((r["start"], r["end"], r["n_merged"]) for r in merge_intervals(df).collect())
    covered = set()
    for (_, _, a, b) in rows:
        covered.update(range(a, b))
    assert covered == {p for (a, b, _) in merged for p in range(a, b)}
    assert sum(n for (_, _, n) in merged) == len(rows)
    assert all(merged[i][1] < merged[i + 1][0] for i in range(len(merged) - 1))
