"""Toxicity of documents, with disguised words restored by a noisy-channel decoder.

Look-alike digits and signs, letters set apart and drawn-out letters are read as
a lattice of the letters that may have been meant.  Viterbi search picks the
likeliest path under a character trigram model of the whole corpus, and the
restored text is scored by the words and word beginnings that mark label 1.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortseq.llm import words
from cohortseq.llm.labelled import SAMPLE, labelled_sample
from cohortseq.llm.quality import scored

#: Letters that digits and signs stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Log-probability that a writer swaps a letter for a look-alike, or repeats or separates letters.
SWAP, EXTRA = -1.0, -0.5
#: Word beginnings of these lengths are features besides whole words.
PREFIXES = (4, 5, 6, 7)

_SIGNS = re.escape("".join(LOOKALIKES))
_L = rf"[a-z{_SIGNS}]"
#: Single letters set apart by spaces; one or two letters set apart by another separator; words with a look-alike
#: before a letter, or a letter three times in a row.
DISGUISED = re.compile(
    rf"(?<![^\W_]){_L}(?: {_L}){{3,}}(?![^\W_])"
    rf"|(?<![^\W_]){_L}{{1,2}}([._*-]){_L}{{1,2}}(?:\1{_L}{{1,2}})+(?![^\W_])"
    rf"|(?<!{_L[:-1]}._*-]){_L}*(?:[{_SIGNS}]+[a-z]|([a-z])\2\2){_L}*"
)

#: What looks disguised, but is a number: without any letter, or an ordinal.
NUMBER = re.compile(r"[^a-z]*|\d+(?:st|nd|rd|th)")

_CODE = np.zeros(256, np.int64)
_CODE[97:123] = np.arange(1, 27)
_LETTER = _CODE > 0
_SIGN = np.array([chr(b) in LOOKALIKES for b in range(256)])
_GAP = np.array([chr(b) in "._*-" for b in range(256)])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others, from all texts; shape (27, 27, 27), 0 stands for a word's edge."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(27**3, np.int64)
        for b in words.slices(batches):
            data, offsets = words.buffer(pc.utf8_lower(b.column("text")))
            code = np.insert(_CODE[data], np.repeat(offsets, 2), 0)  # no letters follow each other across texts
            sums += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
        used = np.flatnonzero(sums)
        yield pa.record_batch({"gram": used, "n": sums[used]})

    total = np.full(27**3, 0.1)
    for r in docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        total[r.gram] += r.n
    total = total.reshape(27, 27, 27)
    return np.log(total / total.sum(axis=2, keepdims=True))


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest words behind disguised ones, by Viterbi search over pairs of last letters.

    A space either sets letters of one word apart or ends a word.  Each pair keeps its best
    path as a chain of (path before, letter), so the work grows with the length only.
    """
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for c in token:
        after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (cost, word) in paths.items():
            if c == " " and b and cost + model[a, b, 0] > after.get((b, 0), (-np.inf,))[0]:
                after[b, 0] = cost + model[a, b, 0], (word, " ")
            steps = [(ord(x) - 96, SWAP) for x in LOOKALIKES.get(c, "")]
            if "a" <= c <= "z":
                steps.append((ord(c) - 96, 0.0))
            if not steps or b and any(x == b for x, _ in steps):
                if cost + EXTRA > after.get((a, b), (-np.inf,))[0]:
                    after[a, b] = cost + EXTRA, word
            for x, price in steps:
                now = cost + price + model[a, b, x]
                if now > after.get((b, x), (-np.inf,))[0]:
                    after[b, x] = now, (word, chr(96 + x))
        paths = after
    (_, word), letters = max(((cost + model[a, b, 0], word) for (a, b), (cost, word) in paths.items()), key=lambda p: p[0]), []
    while word:
        word, letter = word
        letters.append(letter)
    return "".join(reversed(letters))


def restored(column: pa.Array, model: np.ndarray) -> pa.Array:
    """Lower-case texts with their disguised words restored."""
    column = pc.utf8_lower(column)
    data, offsets = words.buffer(column)
    letter, sign, gap = _LETTER[data], _SIGN[data], _GAP[data]
    odd = np.zeros(len(data) + 1, bool)
    odd[1:-1] |= sign[:-1] & letter[1:]
    odd[1:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[1:-1] == data[2:])
    either = letter | sign
    odd[1:-2] |= either[:-2] & gap[1:-1] & either[2:]
    spaced = either[:-2] & (data[1:-1] == 32) & either[2:]
    odd[1:-6] |= spaced[:-4] & spaced[2:-2] & spaced[4:]
    at = np.flatnonzero(odd)
    if not len(at):
        return column
    # Only the surroundings of odd places are searched, from white space to white space within one text.
    new = np.concatenate([[True], np.diff(at) > 64])
    first, last = at[new], at[np.concatenate([new[1:], [True]])]
    doc = np.searchsorted(offsets, first, "right") - 1
    edges = np.sort(np.concatenate([np.flatnonzero((data == 32) | (data == 10)), offsets]))
    low = edges[np.searchsorted(edges, np.maximum(first - 24, 0), "right") - 1]
    high = edges[np.searchsorted(edges, np.minimum(last + 64, len(data)))]
    known: dict[str, str] = {}

    def plain(m: re.Match) -> str:
        token = m[0]
        if token not in known:
            known[token] = token if NUMBER.fullmatch(token) else restore(token, model)
        return known[token]

    pieces, longer, done = [], np.zeros(len(offsets), np.int64), 0
    for i, a, b in zip(doc.tolist(), low.tolist(), high.tolist()):
        while a < b:
            a = max(a, done)
            end = min(b, int(offsets[i + 1]))
            if a < end:
                text = DISGUISED.sub(plain, data[a:end].tobytes().decode()).encode()
                pieces += [data[done:a].tobytes(), text]
                longer[i + 1] += len(text) - (end - a)
                done = end
            a, i = end, i + 1
            if a >= len(data):
                break
    pieces.append(data[done:].tobytes())
    return pa.StringArray.from_buffers(len(column), pa.py_buffer((offsets + np.cumsum(longer)).astype(np.int32)), pa.py_buffer(b"".join(pieces)))


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number of each word, one row of feature hashes a word: the whole word, then its beginnings)."""
    texts = words.Texts(column)
    doc, start, end = texts.runs(words.WORD_BYTES)
    return doc, np.stack([texts.hashes(start, end)] + [texts.hashes(start, np.minimum(start + n, end)) for n in PREFIXES], axis=1)


class Lookup:
    """Places of feature hashes in a sorted list; a table of some of their bits leaves few of them to search for."""

    def __init__(self, marks: np.ndarray):
        self.marks, self.mask = marks, np.uint64((1 << (16 + 6 * (len(marks) > 10_000))) - 1)
        self.table = np.zeros(int(self.mask) + 1, bool)
        self.table[marks & self.mask] = True

    def __call__(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(indices into the flat ``found``, their places among the marks) of those that are marks."""
        near = np.flatnonzero(self.table[found.ravel() & self.mask])
        at = np.searchsorted(self.marks, found.ravel()[near])
        at[at == len(self.marks)] = 0
        same = self.marks[at] == found.ravel()[near] if len(self.marks) else np.zeros(0, bool)
        return near[same], at[same]


def _evidence(doc: np.ndarray, found: np.ndarray, n: int, lookup: Lookup, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text: the greatest weight of a word in it, and the log of the number of words with one."""
    top = np.zeros(n)
    hit, at = lookup(found)
    word = hit // found.shape[1]
    np.maximum.at(top, doc[word], weight[at])
    first = np.concatenate([[True], word[1:] != word[:-1]]) if len(word) else np.zeros(0, bool)
    return top, np.log1p(np.bincount(doc[word[first]], minlength=n))


def _once(doc: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The feature hashes of a run of texts, each once a text."""
    flat = found.ravel()
    key = words.mix(flat) + np.repeat(doc, found.shape[1]).astype(np.uint64)
    order = np.argsort(key)
    return flat[order[np.concatenate([[True], np.diff(key[order]) > 0])]] if len(order) else flat


def _marks(positive: list[np.ndarray], n_positive: int, negative: np.ndarray, n_negative: int, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features bound to label 1 beyond chance (Chernoff bound over all candidates, 5 %), with their log-count ratios."""
    p, share = np.array(positive, float), n_positive / (n_positive + n_negative)
    rate = p / (p + negative)
    with np.errstate(divide="ignore", invalid="ignore"):
        divergence = rate * np.log(rate / share) + np.where(rate < 1, (1 - rate) * np.log((1 - rate) / (1 - share)), 0)
    keep = (rate > share) & ((p + negative) * divergence > np.log(max(1, len(candidates)) / 0.05))
    ratio = np.log((p + 0.5) / (n_positive + 1)) - np.log((negative + 0.5) / (n_negative + 1))
    return candidates[keep], ratio[keep]


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``score``: from 0 to 1, higher where label 1 is likelier.

    The letter model counts all texts.  The words are learned in one task from at
    most ``sample`` labelled documents (see ``labelled_sample``).  Every text is then
    restored and scored whole, where it lies.  Null and empty texts score as texts
    without a marked word.
    """
    model = letter_model(docs)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts with label 1 come first: only their features can mark it, and the rest are counted for those alone.
        held, target, positive, candidates, negative = [], [], np.zeros(0), np.zeros(0, np.uint64), None
        seen: list[tuple[np.ndarray, np.ndarray, int]] = []
        for b in words.slices(batches):
            ones = int(pc.sum(b.column("label")).as_py())
            for part, y in ((b.slice(0, ones), 1), (b.slice(ones), 0)):
                if not part.num_rows:
                    continue
                doc, found = features(restored(part.column("text"), model))
                target += [y] * part.num_rows
                if y:
                    held.append(_once(doc, found))
                else:
                    if negative is None:
                        candidates, positive = np.unique(np.concatenate([*held, candidates]), return_counts=True)
                        candidates, positive = candidates[positive > 1], positive[positive > 1]
                        negative, known = np.zeros(len(candidates)), Lookup(candidates)
                    kept = np.unique(known(found)[0] // found.shape[1])
                    doc, found = doc[kept], found[kept]
                    negative += np.bincount(known(_once(doc, found))[1], minlength=len(candidates))
                seen.append((doc, found, part.num_rows))
        y = np.array(target, float)
        marks, weight = (np.zeros(0, np.uint64), np.zeros(0)) if negative is None or not len(candidates) else _marks(positive, y.sum(), negative, len(y) - y.sum(), candidates)
        lookup = Lookup(marks)
        x = np.concatenate([np.stack([np.ones(n), *_evidence(d, f, n, lookup, weight)], axis=1) for d, f, n in seen] or [np.zeros((0, 3))])
        beta = np.zeros(3)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            beta += np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (y - p) - 0.1 * beta), -2, 2)
        yield pa.record_batch({"marks": [marks.astype(np.int64)], "weight": [weight], "beta": [beta]})

    fitted = labelled_sample(docs, labels, label, sample).mapInArrow(train, "marks array<long>, weight array<double>, beta array<double>").first()
    marks, weight, beta = (np.array(fitted.marks, np.int64).view(np.uint64), np.array(fitted.weight), np.array(fitted.beta)) if fitted else (np.zeros(0, np.uint64), np.zeros(0), np.zeros(3))
    lookup = Lookup(marks)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.slices(batches, "_text"):
            top, count = _evidence(*features(restored(b.column("_text"), model)), b.num_rows, lookup, weight)
            z = np.clip(beta[0] + beta[1] * top + beta[2] * count, -700, 700)
            yield pa.record_batch([*(b.column(i) for i in range(b.num_columns - 1)), pa.array(1 / (1 + np.exp(-z)))], [*b.schema.names[:-1], "score"])

    return scored(docs, score)
