"""Texts of like shape whose quality shows in their wording only.  All texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cohortseq.llm import quality
from cohortseq.llm.labelled import held_out

GOOD = "the river rises in spring when melting snow fills every brook and farmers open their gates to water early fields".split()
POOR = "buy cheap pills online now best price free shipping order today click here casino bonus win cash prize limited offer".split()


def test_wording_tells_good_from_poor(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choice((POOR, GOOD)[i % 2] if draw.random() < 0.5 else GOOD + POOR) for _ in range(60)) + ".", i % 2) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    got = quality.quality_scores(table.select("doc_id", "text"), table.select("doc_id", "quality")).join(table.select("doc_id", "quality"), "doc_id").where(held_out(F.col("doc_id"))).toPandas()
    assert len(got) > 80 and ((got.score >= 0.5) == (got.quality == 1)).mean() > 0.95
