"""Vectorised words, word hashes and word shingles over Arrow string columns.

Texts stay in their Arrow buffer; NumPy marks word edges and derives each
word's hash from running sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Bytes that belong to words: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Bytes that belong to whitespace-separated tokens.
TOKEN_BYTES = np.array([b not in b" \t\n\r\x0b\x0c" for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (xor-shift and multiply), so any of their bits can be used."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``max_bytes`` of text; a longer text gets a run of its own.

    Null texts become empty ones.
    """
    for batch in batches:
        at = batch.schema.get_field_index(column)
        batch = batch.set_column(at, column, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, where each begins and the last ends), without a copy."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8), offsets - offsets[0]


class Texts:
    """The bytes of a string column, with running sums from which the hash of any span follows."""

    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, column: pa.Array):
        self.data, self.offsets = buffer(column)
        if len(Texts._powers) <= len(self.data):
            n = len(self.data) * 5 // 4 + 1
            Texts._powers = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE)]))
            Texts._inverses = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, _INVERSE)]))
        self.sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * Texts._powers[: len(self.data)], out=self.sums[1:])

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text number, start, end) of every maximal run of bytes that ``member`` marks; runs end with their text."""
        inside = member[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        return np.searchsorted(self.offsets, start, "right") - 1, start, end

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each span's bytes, the same wherever the span lies."""
        return mix((self.sums[end] - self.sums[start]) * Texts._inverses[start])


def shingles(column: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text number, shingle hash) of every run of ``width`` lower-case words, in text order.

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    texts = Texts(pc.utf8_lower(column))
    doc, start, end = texts.runs(WORD_BYTES)
    return join_shingles(doc, texts.hashes(start, end), width)


def join_shingles(doc: np.ndarray, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes from word hashes that are grouped by text."""
    if not len(words):
        return doc, words
    n = len(words)
    out = np.zeros(n, np.uint64)
    for j in range(width):
        out[: n - j] = out[: n - j] * _BASE + words[j:]
    whole = np.zeros(n, bool)
    whole[: max(0, n - width + 1)] = doc[: max(0, n - width + 1)] == doc[width - 1 :] if n >= width else False
    first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    size = np.diff(np.concatenate([first, [n]]))
    short, held = first[size < width], size[size < width]
    folded = held.astype(np.uint64)
    for j in range(width - 1):
        more = held > j
        folded[more] = folded[more] * _BASE + words[short[more] + j]
    out[short] = folded
    whole[short] = True
    return doc[whole], mix(out[whole])
