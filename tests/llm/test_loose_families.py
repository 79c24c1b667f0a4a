"""Many loosely similar texts cost few comparisons, and links among them are found."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from cohortseq.llm import near_duplicates


def test_comparisons_do_not_grow_with_the_pairs_of_a_family(spark, monkeypatch):
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(10**6)}"
    template, texts = [word() for _ in range(200)], []
    for _ in range(300):
        texts.append(" ".join(template + [word() for _ in range(6)]))
    # The last two are twins but for their last words.
    texts.append(" ".join(texts[-1].split()[:-2] + [word(), word()]))
    compared, judged = [], near_duplicates._judged

    def counting(spark, pairs, *rest):
        compared.append(pairs.count())
        return judged(spark, pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_judged", counting)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # A single band of many samples, so that the exact search has to settle nearly all texts.
    got = {r.doc_id: r.class_doc_id for r in near_duplicates.near_duplicates(docs, bands=1, rows=20).collect()}
    assert got == {i: min(i, 299) for i in range(301)}
    assert sum(compared) < 5 * len(texts)


def test_outlines_rule_out_no_similar_pair():
    draw = random.Random(6)
    word = lambda: f"w{draw.randrange(10**6)}"
    x, y = [], []
    for i in range(200):
        own = [word() for _ in range(20 + 5 * i)]
        x.append(" ".join(own))
        y.append(" ".join(own[: len(own) - draw.randrange(len(own) // 4)]))
    weights = near_duplicates.Weights((np.zeros(0, np.uint64), np.zeros(0)), 0.01)
    sides = []
    for texts in (x, y, x[1:] + x[:1]):
        doc, shingle, count = near_duplicates.counted(pa.array(texts))
        sides.append(near_duplicates.outlines(doc, shingle, weights(shingle, count), len(texts)))
    alike = near_duplicates.similarity(pa.array(x), pa.array(y), weights) >= 0.8
    assert alike.sum() > 100 and near_duplicates.may_be_similar(sides[0], sides[1], 0.8)[alike].all()
    # Unlike texts are mostly ruled out.
    assert near_duplicates.may_be_similar(sides[0], sides[2], 0.8).mean() < 0.5
    heavy = np.full((1, near_duplicates.OUTLINE), np.inf, np.float16)
    assert near_duplicates.may_be_similar(heavy, sides[0][:1], 0.8).all()
