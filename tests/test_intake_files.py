"""What the intake, post-filter and QC jobs leave on disk, and the measured QC sheet against plain Python figures."""

from __future__ import annotations

import os
import statistics
from collections import Counter, defaultdict

import pytest
from cohortseq.plans import alignments, coverage, qc, reads


@pytest.fixture
def folder(small_dirs):
    return small_dirs[-1]


def same(a, b) -> bool:
    return Counter(map(str, a.collect())) == Counter(map(str, b.collect()))


def test_validated_reads_are_written_once_each(spark, folder, tmp_path):
    checks = reads.validate_reads(spark, folder, f"{tmp_path}/r")
    kept, put_aside = (spark.read.parquet(f"{tmp_path}/r/{name}") for name in ("reads", "quarantine"))
    assert kept.count() + put_aside.count() == spark.read.parquet(f"{folder}/reads.parquet").count() and checks.count()


def test_measured_qc_sheet(spark, folder, tmp_path):
    got = {r.sample_id: r for r in qc.measured_qc_sheet(spark, folder, f"{tmp_path}/sheet").collect()}
    raw, aligned = defaultdict(list), defaultdict(list)
    for r in spark.read.parquet(f"{folder}/reads.parquet").collect():
        raw[r.sample_id].append((r.seq, r.qual, r.mate == 1))
    mapped, copies, inserts = Counter(), Counter(), defaultdict(Counter)
    for r in spark.read.parquet(f"{folder}/alignments.parquet").collect():
        mapped[r.sample_id] += not r.flag & 0x204
        if not r.flag & 0x900:
            aligned[r.sample_id].append((r.seq or "", r.qual or "", bool(r.flag & 0x40)))
            copies[r.sample_id] += bool(r.flag & 0x400)
        if r.flag & 0x41 == 0x41 and not r.flag & 0xF0C and r.tlen and r.mate_chrom in ("=", r.chrom) and r.mate_chrom:
            inserts[r.sample_id][abs(r.tlen)] += 1

    def figures(rows):
        if not rows:
            return [None] * 4
        seq, qual = "".join(s for s, _, _ in rows).upper(), "".join(q for _, q, _ in rows)
        called, lengths = len(seq) - seq.count("N"), [len(s) for s, _, first in rows if first]
        return [len(rows) / 1e6, (seq.count("G") + seq.count("C")) / called * 100, sum(ord(q) >= 63 for q in qual) / len(seq) * 100, sum(lengths) / len(lengths)]

    median = {r.sample_id: r.median_cov for r in coverage.median_coverage(spark, folder).collect()}
    chroms = defaultdict(list)
    for r in coverage.depth_by_chrom(spark, folder).collect():
        if r.chrom[3:].isdigit():
            chroms[r.sample_id].append(r.mean_depth)
    assert set(got) == set(raw) | set(aligned) and len(got) > 3
    for sample, r in got.items():
        n, has = len(aligned[sample]), bool(aligned[sample])
        want = [*figures(raw[sample]), *figures(aligned[sample]), *((mapped[sample] / 1e6, mapped[sample] / n * 100, copies[sample] / n * 100) if has else (None,) * 3)]
        want += [median.get(sample), statistics.median(chroms[sample]) if chroms[sample] else None]
        want.append(max(inserts[sample].items(), key=lambda i: (i[1], -i[0]))[0] if inserts[sample] else None)
        values = [v for k, v in r.asDict().items() if k not in ("sample_id", "adapter_pct", "qc_status")]
        assert values == pytest.approx(want)
        assert ("Low %Map" in r.qc_status) == (r.map_pct is None or r.map_pct < 90)
    report = spark.read.csv(f"{tmp_path}/sheet", header=True)
    assert {r.sample_id: r.qc_status for r in report.collect()} == {s: r.qc_status for s, r in got.items()}
