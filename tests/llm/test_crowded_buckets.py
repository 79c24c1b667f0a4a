"""Near duplicates among many texts that share most of their words, so that their buckets are crowded."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from cohortseq.llm import near_duplicates


def test_pairs_are_found_within_a_family_of_one_template(spark):
    draw = random.Random(8)
    word = lambda: f"w{draw.randrange(10**6)}"
    template, texts = [word() for _ in range(500)], []
    for _ in range(120):
        own = [word() for _ in range(20)]
        texts += [" ".join(template + own), " ".join(template + own[:-8] + [word() for _ in range(8)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = near_duplicates.Weights(near_duplicates.common_shingles(docs, 0.01, 5), 0.01)
    alike = lambda pairs: near_duplicates.similarity(pa.array([texts[a] for a, _ in pairs]), pa.array([texts[b] for _, b in pairs]), weights)
    twins, others = [(i, i + 1) for i in range(0, 240, 2)], [(0, j) for j in range(2, 240)]
    assert 0.6 < alike(others).min() and alike(others).max() < 0.8 < alike(twins).min() < 0.86
    got = {r.doc_id: r.class_doc_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert all(got[i] in (i, i - 1) for i in range(240))
    assert np.mean([got[b] == a for a, b in twins]) >= 0.95
