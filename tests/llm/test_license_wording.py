"""License notices whose leading word was changed."""

from __future__ import annotations

import re

import pytest

from cohortseq.llm import licenses


@pytest.mark.parametrize("text, name, share", [("Distributed under the MIT License", "MIT", 4 / 5), ("Distributed under the Apache License, Version 2.0", "Apache-2.0", 7 / 8)])
def test_short_notices_are_found_without_their_first_word(text, name, share):
    assert [(found, coverage) for found, _, _, coverage in licenses.find_licenses(f"Notes. {text}.")] == [(name, share)]


@pytest.mark.parametrize("name", licenses.TEMPLATES)
def test_no_single_changed_word_hides_a_notice_but_one_of_its_name(name):
    words, own = re.findall(r"\w+", licenses.TEMPLATES[name]), licenses.NAMES.get(name, "").split()
    start = next(i for i in range(len(words)) if [w.lower() for w in words[i : i + len(own)]] == own)
    for i in range(len(words) if len(words) >= 5 else 0):
        found = [f[0] for f in licenses.find_licenses(" ".join([*words[:i], "changed", *words[i + 1 :]]))]
        assert name not in found if start <= i < start + len(own) else found, i


def test_a_license_is_named_only_by_its_own_words():
    for text in ("Released under the BSD License", "Licensed under the Mozilla Public License, Version 2.0", "Licensed under CC BY 4.0 (also BY-SA)",
                 "This work is licensed under the GNU Lesser General Public License, version 3",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"):
        assert licenses.find_licenses(text) == [], text
    for name, text in licenses.TEMPLATES.items():
        assert [f[0] for f in licenses.find_licenses(f"Notes. {text}\nMore.")] == [name]
