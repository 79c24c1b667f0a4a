"""Periodic runs against a search that tries every period at every place; all texts are made up."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from cohortseq.llm import repeats


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            part = words[start : start + length]
            if length >= max(6, 4 * period) and all(part[p:] != part[:-p] for p in range(1, period)):
                runs.append((start, length, period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def test_runs_match_a_plain_search():
    draw, texts = random.Random(1), ["", " \t", "\x1c a \x85 \xa0 é é é é é é", "so " * 6, "so " * 5, "a b c d " * 4 + "a b", "a b c d " * 3 + "a b c"]
    for _ in range(800):
        letters = "abc"[: draw.randrange(1, 4)]
        words = [draw.choice(letters) for _ in range(draw.randrange(50))]
        if words:
            at, period = draw.randrange(len(words)), draw.randrange(1, 7)
            words = words[:at] + (words[at : at + period] * len(words))[: len(words) - at] + [draw.choice(letters) for _ in range(3)]
        texts.append(draw.choice([" ", "\n\t"]).join(words))
    runs, left = repeats.describe(pa.array(texts))
    for text, found, rest in zip(texts, runs.to_pylist(), left.to_pylist()):
        words = re.findall("[^\x20\x09-\x0d]+", text)
        want = plain_runs(words)
        assert [tuple(r.values()) for r in found] == want and rest == collapsed(words, want)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "la la la la la la la", "x"), (3, "w " * 200_000, "x"), (3, "", None)], "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in repeats.periodic_runs(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, [], ""), (None, [(0, 7, 1)], "la"), (3, [(0, 200_000, 1)], "w"), (3, [], "")], key=str)
    assert repeats.periodic_runs(docs.limit(0)).count() == 0
