"""License notices in texts, found by patience alignment with templates.

Words that occur once in both a passage and a template are anchors.  The longest
run of anchors in the same order is kept, and the gaps between them are aligned in
the same way, so changed names, years and wording leave the rest matched.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Notices as their publishers word them, by SPDX name where there is one.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
    "MIT": "Released under the MIT License",
    "MIT notice": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.',
    "ISC notice": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD notice": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "GPL": "This work is licensed under the GNU General Public License, version 3",
    "GPL notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "All rights reserved": "All rights reserved",
}
#: Words that tell a license from others; they must stand in the text unchanged, with nothing between them.
NAMES = {
    "Apache-2.0": "apache license",
    "MIT": "mit license",
    "GPL": "gnu general public license",
    "GPL notice": "gnu general public license",
    "CC-BY-NC-4.0": "cc by nc 4 0",
    "CC-BY-4.0": "attribution 4 0",
    "CC-BY-SA-4.0": "attribution sharealike 4 0",
}
_WORD = re.compile(r"\w+")
#: Words of any text, which lead to passages only where a template has too few others.
_PLAIN = frozenset("a all an and any as at be by do for from in is it may not of on or see so that the this to under with you".split())


def _words(text: str) -> list[str]:
    return [m[0].lower() for m in _WORD.finditer(text)]


_TEMPLATES = {name: _words(text) for name, text in TEMPLATES.items()}


@cache
def _leads(coverage: float) -> dict[str, list[tuple[str, int]]]:
    """Words that lead to passages to align, with the (template, place) of each.

    Each template has more such places than a match at ``coverage`` can miss, so every match holds one.
    """
    leads: dict[str, list[tuple[str, int]]] = {}
    for name, template in _TEMPLATES.items():
        missed, n = len(template) - math.ceil(coverage * len(template) - 1e-9), 0
        for word in sorted(set(template), key=lambda w: (w in _PLAIN, -len(w), w)):
            if n > missed:
                break
            places = [(name, j) for j, w in enumerate(template) if w == word]
            leads.setdefault(word, []).extend(places)
            n += len(places)
    return leads


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched places (in ``text``, in ``template``), ascending in both."""
    matched, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        once = [{w for w, n in Counter(part).items() if n == 1} for part in (text[a:b], template[c:d])]
        place = {w: j for j, w in enumerate(template[c:d], c)}
        anchors = [(i, place[w]) for i, w in enumerate(text[a:b], a) if w in once[0] and w in once[1]]
        # Longest increasing subsequence of template places: ``ends`` holds the least last place of each length.
        ends, last, before = [], [], {}
        for i, j in anchors:
            at = bisect_left(ends, j)
            ends[at : at + 1], last[at : at + 1] = [j], [(i, j)]
            before[i, j] = last[at - 1] if at else None
        pair, chain = last[-1] if last else None, []
        while pair:
            chain.append(pair)
            pair = before[pair]
        if chain:
            matched += chain
            stops = [(a - 1, c - 1), *reversed(chain), (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(stops, stops[1:]) if i + 1 < k and j + 1 < m]
    return sorted(matched)


@cache
def _name_places(name: str) -> range:
    """Where a template holds the words that name its license."""
    template, own = _TEMPLATES[name], NAMES.get(name, "").split()
    start = next(i for i in range(len(template)) if template[i : i + len(own)] == own)
    return range(start, start + len(own))


def named(name: str, pairs: list[tuple[int, int]]) -> bool:
    """Whether aligned words hold the license's own name as one piece."""
    at, own = {j: i for i, j in pairs}, _name_places(name)
    return all(j in at for j in own) and (not own or at[own[-1]] - at[own[0]] == len(own) - 1)


def find_licenses(text: str, coverage: float = 0.8) -> list[tuple[str, int, int, float]]:
    """(license, start, end, coverage) of notices in a text, in order; of overlapping ones, the one with most matched words."""
    leads = _leads(coverage)
    places = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in places]
    found = []
    for at in (i for i, w in enumerate(words) if w in leads):
        for name, j in leads[words[at]]:
            template = _TEMPLATES[name]
            slack = 2 + len(template) // 4
            low = max(0, at - j - slack)
            passage = words[low : max(0, at - j + len(template) + slack)]
            # No alignment matches more words than the passage holds.
            held = set(passage)
            if sum(w in held for w in template) < coverage * len(template):
                continue
            pairs = align(passage, template)
            share = len(pairs) / len(template)
            if pairs and share >= coverage and named(name, pairs):
                found.append((len(pairs), share, places[low + pairs[0][0]][0], places[low + pairs[-1][0]][1], name))
    kept: list[tuple[str, int, int, float]] = []
    for _, share, start, end, name in sorted(found, key=lambda f: (-f[0], -f[1], f[2:])):
        if all(end <= a or b <= start for _, a, b, _ in kept):
            kept.append((name, start, end, share))
    return sorted(kept, key=lambda k: k[1])


def licenses(docs: DataFrame, coverage: float = 0.8) -> DataFrame:
    """``docs`` with ``licenses``: (license, start, end, coverage) of each notice, in code points, ends exclusive.

    A notice counts if at least ``coverage`` of a template's words are aligned, its license's
    name among them.  A column ``licenses`` of the input is replaced.  Null and
    empty texts have none.  Each text is searched whole, where it lies.
    """
    docs = docs.drop("licenses")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    fields = ("license", "start", "end", "coverage")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct(list(zip(fields, (pa.string(), pa.int32(), pa.int32(), pa.float64())))))
        for b in batches:
            texts = pc.fill_null(b.column(b.schema.get_field_index("text")), "")
            found = [[dict(zip(fields, f)) for f in find_licenses(t.as_py(), coverage)] for t in texts]
            yield pa.record_batch([*b.columns, pa.array(found, kind)], [*b.schema.names, "licenses"])

    return docs.mapInArrow(scan, f"{schema}, licenses array<struct<license:string,start:int,end:int,coverage:double>>")
