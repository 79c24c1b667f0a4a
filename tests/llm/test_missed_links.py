"""Links that random draws miss are found by the exact search."""

from __future__ import annotations

import random

import pyarrow as pa

from cohortseq.llm import near_duplicates


def close_pairs(n: int) -> list[str]:
    """Texts of which each second one is just similar enough to the one before."""
    draw = random.Random(3)
    texts = []
    for _ in range(n):
        own = [f"w{draw.randrange(10**6)}" for _ in range(200)]
        changed = own[:180] + [f"w{draw.randrange(10**6)}" for _ in range(20)]
        texts += [" ".join(own), " ".join(changed)]
    return texts


def test_links_that_no_bucket_shows_are_found(spark):
    texts = close_pairs(150)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = near_duplicates.Weights(near_duplicates.common_shingles(docs, 0.01, 5), 0.01)
    assert 0.8 < near_duplicates.similarity(pa.array(texts[::2]), pa.array(texts[1::2]), weights).min() < 0.82
    # A single band of many samples, so that most pairs share no bucket.
    got = {r.doc_id: r.class_doc_id for r in near_duplicates.near_duplicates(docs, bands=1, rows=20).collect()}
    assert got == {i: i - i % 2 for i in range(300)}


def test_one_text_of_each_close_pair_is_kept(spark):
    docs = spark.createDataFrame(list(enumerate(close_pairs(150))), "doc_id long, text string")
    kept = near_duplicates.without_near_duplicates(docs, bands=1, rows=20)
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 300, 2))
