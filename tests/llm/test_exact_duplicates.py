"""Exact duplicates against a plain dictionary, and an index that is filled by several deliveries."""

from __future__ import annotations

import hashlib

import pytest

from cohortseq.llm import exact_duplicates
from cohortseq.session import scratch_path

TEXTS = ["Same Text", "same text", "SAME TEXT", "É", "é", None, "", " ", "x" * 300_000, "X" * 300_000, *["copy"] * 40, "other"]


def lower(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("deliveries", [1, 3])
def test_groups_match_a_dictionary(spark, deliveries):
    docs = spark.createDataFrame([(i, t, "taken") for i, t in enumerate(TEXTS)], "doc_id long, text string, kept string").repartition(5)
    best, size = {}, {}
    for i, text in enumerate(TEXTS):
        best[lower(text)], size[lower(text)] = i, size.get(lower(text), 0) + 1
    want = [(i, best[k], size[k], best[k] == i, hashlib.sha256(k.encode()).hexdigest()) for i, k in enumerate(map(lower, TEXTS))]
    assert sorted(map(tuple, exact_duplicates.duplicate_groups(docs, deliveries=deliveries).collect())) == want
    assert exact_duplicates.duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_stays_of_repeated_rows_and_null_keys(spark):
    docs = spark.createDataFrame([(7, "a"), (7, "a"), (3, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    got = exact_duplicates.duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0) for r in got if r.kept) == [(0, 0), (7, 7)] and len(got) == 6


def test_an_index_outlives_its_delivery(spark):
    folder = scratch_path(spark, "it's an index")
    first = spark.createDataFrame([(1, "a"), (2, "b"), (3, "A")], "doc_id long, text string")
    then = spark.createDataFrame([(4, "b"), (5, "c")], "doc_id long, text string")
    for docs, want in ((first, {1: 3, 2: 2, 3: 3}), (then, {4: 2, 5: 5}), (then, {4: 2, 5: 5})):
        index = exact_duplicates.DigestIndex(spark, folder, buckets=3 if docs is first else 8)
        assert index.buckets == 3
        assert {r.doc_id: r.keep_id for r in exact_duplicates.duplicate_groups(docs, index).collect()} == want
    assert index.entries().count() == 3
