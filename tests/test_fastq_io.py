"""FASTQ export and read-back are an exact round trip; validation splits off malformed records."""

from __future__ import annotations

import glob
import gzip
import os

from cohortseq.operators import reads as R
from cohortseq.sources.fastq import read_fastq_text, write_paired_fastq


def test_paired_export_round_trip(spark, small_dirs, tmp_path):
    reads = spark.read.parquet(os.path.join(small_dirs[-1], "reads.parquet"))
    pairs = R.pair_mates(reads).filter("status = 'paired'")
    out = str(tmp_path / "fastq")
    write_paired_fastq(pairs, out, partitions=3)
    back = read_fastq_text(spark, out + "/*/*/*.txt.gz").collect()
    got = {}
    for r in back:
        mate = 1 if "/mate=1/" in r["file"] else 2
        sample = r["file"].split("sample_id=")[1].split("/")[0]
        got[(sample, r["name"], mate)] = (r["seq"], r["qual"])
    want = {}
    for p in pairs.collect():
        want[(p["sample_id"], p["read_key"], 1)] = (p["r1_seq"], p["r1_qual"])
        want[(p["sample_id"], p["read_key"], 2)] = (p["r2_seq"], p["r2_qual"])
    assert got == want
    # Line k of a mate-1 file pairs with line k of the matching mate-2 file.
    for f1 in glob.glob(out + "/*/mate=1/*.txt.gz"):
        f2 = f1.replace("/mate=1/", "/mate=2/")
        with gzip.open(f1, "rt") as a, gzip.open(f2, "rt") as b:
            la, lb = a.read().split("\n")[0::4], b.read().split("\n")[0::4]
        assert la == lb


def test_quality_lines_starting_with_at_sign(spark, tmp_path):
    # Made-up records for the test: the first quality line begins with '@'.
    text = "@r1\nACGT\n+\n@III\n@r2\nGGCC\n+\nIIII\n"
    path = tmp_path / "x.fastq"
    path.write_text(text)
    rows = sorted((r["record_index"], r["name"], r["seq"], r["qual"]) for r in read_fastq_text(spark, str(path)).collect())
    assert rows == [(0, "r1", "ACGT", "@III"), (1, "r2", "GGCC", "IIII")]


def test_split_valid_reads_keeps_every_row(spark, small_dirs):
    reads = spark.read.parquet(os.path.join(small_dirs[-1], "reads.parquet"))
    valid, bad = R.split_valid_reads(reads)
    assert valid.count() + bad.count() == reads.count()
    assert bad.filter("reason IS NULL").count() == 0
