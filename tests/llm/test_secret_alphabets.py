"""Random-looking strings in every alphabet that keys are written in.  All keys are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from cohortseq.llm import secret_scan


@pytest.mark.parametrize("key", ["xY3kP9wQ-7zL2mRt5vB8_nJc4hG6sTq1-dF0aZ", "qWzRtYpLkJhGfDsAzXcVbNmQ", "qzxkvjwpmtrbnlcdfhgy", "sk4eC39HqLyjWDarjtT1zdp7dc9"])
def test_keys_are_found_and_masked_whole(key):
    text = f"use {key} here, or https://host/{key}"
    assert key in {text[a:b] for a, _, b, _, _ in secret_scan.find_secrets(text)}
    assert secret_scan.mask_text(f"use {key} here") == "use <random> here"


def test_long_words_are_no_keys():
    words = "thequickestwaytothestation getUserNameFromDatabaseConnection get_user_name_from_id_or_none how-to-make-a-good-thing-in-2024 2024-01-01-12-30-55 ----------------"
    assert secret_scan.find_secrets(words) == []
    assert all(secret_scan.find_secrets(word) == [] for word in words.split())


def test_random_spans_keep_clear_of_known_forms():
    draw = random.Random(3)
    key = lambda: "".join(draw.choice("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(draw.randrange(20, 40)))
    text = " ".join(draw.choice(["token=", "", "", "word "]) + key() for _ in range(300))
    taken = [(m.start(), m.end()) for m in secret_scan.ASSIGN.finditer(text)]
    found = secret_scan.random_spans(text, taken, 0.01)
    clear = [s for s in secret_scan.random_spans(text, [], 0.01) if all(s[1] <= c or d <= s[0] for c, d in taken)]
    assert len(taken) > 40 and len(found) > 150
    assert all(b <= c or d <= a for a, b in found for c, d in taken) and len(set(clear) ^ set(found)) <= len(clear) // 20


def test_a_long_list_of_checksums():
    text = "\n".join(f"{hashlib.sha256(str(i).encode()).hexdigest()}  part-{i}.bin" for i in range(60_000))
    assert [kind for _, kind, *_ in secret_scan.find_secrets(text)] == ["hex"] * 60_000
