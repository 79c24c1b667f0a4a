"""Secrets in texts: known forms, and other strings that look drawn at random.

Known forms are assignments to secret-like names, access key numbers and long
hexadecimal runs.  Every other long run of base 64 symbols is put to a battery
of tests of how an ordinary string of its inferred encoding behaves: symbol
frequencies (chi-squared), runs of symbol classes, and serial correlation.  The
longer the string, the stronger the evidence can be, and a document's strings are
judged together at a bounded false-discovery rate weighted by length.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Runs to be tested, in the two alphabets of base 64.
CANDIDATES = (re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{14,}={0,2}"), re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{14,}={0,2}"))
SHORTEST = 16
KINDS = ("assign", "access", "hex", "random")

#: Symbols of each encoding, narrowest first.  Digits alone are numbers, not secrets.
ENCODINGS = {
    "hexadecimal": "0123456789abcdef",
    "upper hexadecimal": "0123456789ABCDEF",
    "base 32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base 36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper base 36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base 64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "URL-safe base 64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_PLACES = {name: {c: i for i, c in enumerate(symbols)} for name, symbols in ENCODINGS.items()}
#: An ordinary string changes between upper case, lower case and digits at most this often, and its neighbours correlate this much.
ORDINARY_CHANGES, ORDINARY_CORRELATION = 0.2, 0.3
#: Share of each letter in words, in percent: the greatest of English, French, German and Spanish.
_SHARE = dict(zip("eaotnisrhuldcgpmwfybvkqzjx", (17, 12, 9, 9, 10, 8, 8, 7, 6, 6, 6, 5, 4.5, 3, 3, 3, 2.4, 2.2, 2, 2, 1.8, 1.4, 1.4, 1.1, 0.6, 0.5)))
_SURPRISE = {c: -math.log(share / sum(_SHARE.values())) for c, share in _SHARE.items()}
_MEAN_SURPRISE = sum(s * math.exp(-s) for s in _SURPRISE.values())
_SPREAD_SURPRISE = math.sqrt(sum((s - _MEAN_SURPRISE) ** 2 * math.exp(-s) for s in _SURPRISE.values()))


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def encoding_of(token: str) -> str | None:
    """The narrowest encoding that holds every symbol; none for digits alone, or with only dashes between them."""
    used = set(token)
    return None if used <= set("0123456789-_") else next((name for name, places in _PLACES.items() if used <= places.keys()), None)


def wordlike(token: str) -> float:
    """Probability that the letters of ordinary words are as rare as these."""
    surprise = [_SURPRISE[c] for c in token.lower() if c in _SURPRISE]
    return _tail((sum(surprise) / len(surprise) - _MEAN_SURPRISE) / _SPREAD_SURPRISE * math.sqrt(len(surprise))) if surprise else 1.0


def battery(token: str) -> float:
    """Probability that an ordinary string of this length and encoding looks as random; 1 where no encoding fits.

    Ordinary means: it uses half of its alphabet, seldom changes between classes of
    symbols, and neighbouring symbols are alike.  The tests' probabilities are
    combined by Fisher's method.  A string without a digit may be words run together,
    so its letters have to be unlike those of words too.
    """
    token = token.rstrip("=")
    name = encoding_of(token)
    if name is None:
        return 1.0
    places, n = _PLACES[name], len(token)
    size, x = len(places), [places[c] for c in token]
    chi = size / n * sum(token.count(c) ** 2 for c in set(token)) - n
    uniform = _tail((size + n - 2 - chi) / math.sqrt(2 * (size - 1) + 4 * (n - 1)))
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" for c in token if c not in "+/-_"]
    changes, chances = sum(a != b for a, b in zip(kinds, kinds[1:])), max(1, len(kinds) - 1)
    runs = sum(math.comb(chances, k) * ORDINARY_CHANGES**k * (1 - ORDINARY_CHANGES) ** (chances - k) for k in range(changes, chances + 1)) if chances < 500 else _tail((changes / chances - ORDINARY_CHANGES) * math.sqrt(chances / 0.16))
    digits = any(c.isdigit() for c in token)
    if not digits and not changes:
        runs = wordlike(token)  # letters of one case have no classes to change between
    mean = sum(x) / n
    spread = sum((v - mean) ** 2 for v in x)
    serial = sum((a - mean) * (b - mean) for a, b in zip(x, x[1:])) / spread if spread else 1.0
    serial = _tail((ORDINARY_CORRELATION - serial) * math.sqrt(n))
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, min(1.0, runs), serial))
    p = math.exp(-half) * (1 + half + half * half / 2)
    return p if digits else max(p, wordlike(token))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans, as disjoint ones in order."""
    union: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if union and a < union[-1][1]:
            union[-1] = (union[-1][0], max(b, union[-1][1]))
        else:
            union.append((a, b))
    return union


def random_spans(text: str, taken: list[tuple[int, int]], rate: float) -> list[tuple[int, int]]:
    """Spans of random-looking strings clear of ``taken``, at false-discovery rate ``rate`` within the text.

    Benjamini and Hochberg's procedure with weights: a string's share of the error
    budget is its share of the candidates' characters.  Strings with a digit, strings
    without one and strings with dashes are judged apart, so that a text's many long or
    hyphenated words don't raise the bar for its keys.  Overlapping finds become one.
    """
    families: dict[str, list[tuple[int, int]]] = {}
    taken = merged(taken)
    starts = [a for a, _ in taken]
    for form in CANDIDATES:
        for m in form.finditer(text):
            a, b = m.span()
            before = bisect_left(starts, b)  # of the taken spans that start before b, the last one reaches furthest
            if b - a >= SHORTEST and not (before and taken[before - 1][1] > a):
                family = "dashes" if "-" in m[0] or "_" in m[0] else "digits" if any(c.isdigit() for c in m[0]) else "letters"
                # A run of letters and digits alone is found in both alphabets, and between '+' or '/' it is part of a longer one.
                if family == "dashes" or form is CANDIDATES[0]:
                    families.setdefault(family, []).append((a, b))
    kept: list[tuple[int, int]] = []
    for found in families.values():
        mean = sum(b - a for a, b in found) / len(found)
        ranked = sorted((battery(text[a:b]) * mean / (b - a), a, b) for a, b in found)
        last = max((i for i, (p, _, _) in enumerate(ranked, 1) if p <= rate * i / len(ranked)), default=0)
        kept += [(a, b) for _, a, b in ranked[:last]]
    return merged(kept)


def find_secrets(text: str, rate: float = 0.01) -> list[tuple[int, str, int, int, int]]:
    """(start, kind, end, start and end of the secret itself) in order of start, then of ``KINDS``.

    Known forms don't overlap others of their kind; a random string overlaps none of them.
    """
    spans = [(m.start(), 0, m.end(), *m.span(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [(m.start(), kind, m.end(), *m.span()) for kind, form in ((1, ACCESS), (2, HEX)) for m in form.finditer(text)]
    spans += [(a, 3, b, a, b) for a, b in random_spans(text, [(s[0], s[2]) for s in spans], rate)]
    return [(start, KINDS[kind], *rest) for start, kind, *rest in sorted(spans)]


def secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """``docs`` with ``secrets``: (kind, start, end, value_start, value_end) of each, in code points, ends exclusive.

    Null and empty texts have none.  Each text is searched whole, where it lies, and
    equal texts have equal secrets.
    """
    docs = docs.drop("secrets")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    fields = ("start", "kind", "end", "value_start", "value_end")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), *((k, pa.int32()) for k in ("start", "end", "value_start", "value_end"))]))
        for b in batches:
            texts = pc.fill_null(b.column(b.schema.get_field_index("text")), "")
            found = [[dict(zip(fields, s)) for s in find_secrets(t.as_py(), rate)] for t in texts]
            yield pa.record_batch([*b.columns, pa.array(found, kind)], [*b.schema.names, "secrets"])

    return docs.mapInArrow(scan, f"{schema}, secrets array<struct<kind:string,start:int,end:int,value_start:int,value_end:int>>")


def masked(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in angle brackets; a null text stays null.

    Where secrets overlap, the masks' union is replaced once, under the first one's kind.
    """

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = b.schema.get_field_index("text")
            texts = [None if t is None else mask_text(t, rate) for t in b.column(at).to_pylist()]
            yield b.set_column(at, b.schema.field(at), pa.array(texts, b.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)


def mask_text(text: str, rate: float = 0.01) -> str:
    """``text`` with its secrets replaced by their kinds."""
    out, done = [], 0
    for start, end, kind in sorted((a, b, kind) for _, kind, _, a, b in find_secrets(text, rate)):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])
