"""Mate overlap, adapter detection and trimming, report leaves and the batch store, on made-up rows."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from cohortseq.operators import reads as R
from cohortseq.sources.qc_reports import scan_qc_reports
from cohortseq.streaming.store import VersionedTable

ADAPTER = "AGATCGGAAGAGCACACGTCTGAACTCCAGTCACATCG"
PAIR = {"A": "T", "C": "G", "G": "C", "T": "A"}


def mates(insert: str, length: int, tail: str) -> tuple[str, str]:
    back = "".join(PAIR[b] for b in reversed(insert))
    return (insert + tail)[:length], (back + tail)[:length]


def read_table(spark, inserts, sample="s", tail=ADAPTER + "C" * 100):
    rows = []
    for i, insert in enumerate(inserts):
        for mate, seq in enumerate(mates(insert, 101, tail), 1):
            rows.append((sample, "f", mate, f"i:1:f:1:1:{i}:1", seq, "F" * len(seq)))
    return spark.createDataFrame(rows, "sample_id string, source_file string, mate int, read_name string, seq string, qual string")


def bases(seed: int, n: int) -> str:
    return "".join(random.Random(seed).choices("ACGT", k=n))


def test_overlap_survives_an_error_in_the_first_bases(spark):
    for size in (60, 101, 150):
        r1, r2 = mates(bases(size, size), 101, ADAPTER + bases(1, 60))
        r1 = r1[:5] + PAIR[r1[5]] + r1[6:]
        got = spark.createDataFrame([(r1, r2)], "a string, b string").select(R.overlap_insert(F.col("a"), F.col("b")).alias("n")).first().n
        assert got == size


def test_short_inserts_are_found_despite_errors(spark):
    pairs, want = [], []
    for size in range(25, 45):
        for errors in range(6):
            r1, r2 = mates(bases(size, size), 101 - size % 3, ADAPTER + bases(1, 90))
            for at in random.Random(size * 10 + errors).sample(range(size), errors):
                r1 = r1[:at] + PAIR[r1[at]] + r1[at + 1 :]
            pairs.append((len(pairs), r1, r2))
            want.append(size)
    pairs += [(len(pairs), "N" * 100, "N" * 100), (len(pairs) + 1, None, "ACGT"), (len(pairs) + 2, bases(7, 100), bases(8, 90))]
    rows = spark.createDataFrame(pairs, "i int, a string, b string").select("i", R.overlap_insert(F.col("a"), F.col("b")).alias("n"))
    assert [r.n for r in rows.orderBy("i").collect()] == [*want, None, None, None]


def test_adapters_come_from_read_ends_only(spark):
    short, long = [bases(i, 70) for i in range(8)], [bases(100, 40) + bases(200 + i, 110) for i in range(8)]
    reads = read_table(spark, short + long).union(read_table(spark, long, "clean"))
    found = {r.sample_id: r.adapter for r in R.detect_adapters(reads).collect()}
    assert found["clean"] is None and found["s"].startswith(ADAPTER[:30])
    raw = R.pair_mates(reads).filter("status = 'paired'")
    judged = R.filter_read_pairs(R.trim_adapters(raw, R.detect_adapters(reads)))
    cut = {(r.sample_id, r.r1_adapter_trimmed, r.r2_adapter_trimmed) for r in judged.collect()}
    assert cut == {("s", 31, 31), ("s", 0, 0), ("clean", 0, 0)}
    report = {r.sample_id: r.adapter_trimmed_reads for r in R.cleaning_report(raw, judged).collect()}
    assert report == {"s": 16, "clean": 0}


def test_deep_report_leaves_are_kept(spark):
    body = '{"report_general_stats_data": [{"x": {"a": {"b": {"c": {"d": {"e": {"f": 7}}}}}, "g": 1}}]}'
    table = spark.createDataFrame([("r", datetime.datetime(2024, 1, 1), body)], "report_id string, created timestamp, body string")
    assert {(r.metric, r.value) for r in scan_qc_reports(table).collect()} == {("a.b.c.d.e.f", 7.0), ("g", 1.0)}


def test_only_a_missing_store_is_empty(spark, tmp_path):
    assert not VersionedTable(spark, str(tmp_path / "none")).exists()
    broken = tmp_path / "broken"
    broken.mkdir()
    (broken / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        VersionedTable(spark, str(broken)).exists()


def test_overlaps_are_searched_once_when_their_result_is_filtered(spark):
    pairs = spark.createDataFrame([("s", "ACGT" * 10, "ACGT" * 10)], "sample_id string, r1_seq string, r2_seq string")
    found = pairs.select(R.overlap_insert(F.col("r1_seq"), F.col("r2_seq")).alias("size")).filter("size > 20")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert [r["size"] for r in found.collect()] == [40]
