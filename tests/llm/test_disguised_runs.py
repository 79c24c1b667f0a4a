"""Disguised words in long runs and beside single-letter words.  All texts are made up for the tests."""

from __future__ import annotations

import pyarrow as pa

from cohortseq.llm import toxicity


def test_spaced_runs_keep_their_words_apart_at_any_length(spark):
    text = "such a stupid idea of the clown and the idiot who lost the trash in a river"
    model = toxicity.letter_model(spark.createDataFrame([(text,)] * 50, "text string"))
    spaced = " ".join("the stupid clown and the idiot lost".replace(" ", ""))
    drawn = "stu" + "u" * 60 + "pid"
    got = toxicity.restored(pa.array(["such a s t u p i d idea", spaced, f"a {drawn} idea", " ".join("stupid" * 5000)]), model).to_pylist()
    assert got[0] == "such a stupid idea"
    assert {"stupid", "idiot"} <= set(got[1].split())
    assert got[2] == "a stupid idea"
    assert set(got[3].split()) == {"stupid"}


def test_numbers_stay_numbers(spark):
    texts = ["from 10.0.0.1 to 1.0.0.4", "4 5 5 4 0 1 9", "the 1st, 3rd and 20th", "1 0 0 1 3 4"]
    docs = spark.createDataFrame([(i, "the first and the third stone of the tower") for i in range(20)], "doc_id long, text string")
    assert toxicity.restored(pa.array(texts), toxicity.letter_model(docs)).to_pylist() == texts
