"""Packing of documents into training sequences of equal attention cost.

A piece of a document costs a linear part plus a quadratic part of its length, as
attention stays within a document.  Pieces are dealt in descending order, each to
the cheapest sequence with room for it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

LENGTH = 2048
#: Cost of a token, and of a pair of tokens in the same piece.
LINEAR, QUADRATIC = 1.0, 1.0 / 1024
#: Pieces that are dealt out together.
WINDOW = 4096


def byte_symbols() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves, others for 256 onwards."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def encoder(path: str):
    """A function from a text to its ids under the byte-level BPE vocabulary in ``path``.

    The vocabulary of a tokenizers file is run by the faster tiktoken.  A text that
    its pattern engine refuses, such as a million blanks, goes to tokenizers itself.
    """
    import json

    import tiktoken
    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        model = json.load(f)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    byte_of = byte_symbols()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    fast = tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except BaseException as refused:  # the engine's panic isn't an Exception
            if isinstance(refused, (KeyboardInterrupt, SystemExit)):
                raise
            return np.array(slow.encode(text, add_special_tokens=False).ids, "<u4")

    return encode


def deal(sizes: np.ndarray, sequences: int, length: int = LENGTH) -> tuple[list[tuple[int, int, int, int, int]], list[tuple[int, int, int]]]:
    """Fill ``sequences`` sequences from pieces of these sizes: (piece, from, tokens, sequence, offset), and (piece, from, tokens) left over.

    Pieces go in descending order to the cheapest sequence with room.  If none has
    room for a whole piece, the emptiest one takes as much of it as fits and the rest
    is dealt next, so every sequence is full where there are tokens enough.
    """
    cost, room = np.zeros(sequences), np.full(sequences, length)
    dealt, left = [], []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        start, rest = 0, int(sizes[piece])
        while rest:
            fits = room >= rest
            if fits.any():
                at, take = int(np.argmin(np.where(fits, cost, np.inf))), rest
            else:
                at = int(np.argmax(room)) if sequences else 0
                take = int(room[at]) if sequences else 0
                if not take:
                    left.append((piece, start, rest))
                    break
            dealt.append((piece, start, take, at, length - int(room[at])))
            cost[at] += LINEAR * take + QUADRATIC * take * take
            room[at] -= take
            start, rest = start + take, rest - take
    return dealt, left


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", length: int = LENGTH, end: int = 1, window: int = WINDOW) -> DataFrame:
    """One row per piece: (key, start, length, ids, doc_tokens, sequence_id, offset).

    A document is its ids and then ``end``; a null text counts as empty.  Whole
    sequences are cut off documents that are longer than one.  What remains is dealt
    out ``window`` pieces at a time, within a partition, so no rows move and memory
    stays bounded.  A partition's last tokens go to sequences of 1024, 512, ... tokens,
    which need no padding.  Repeated rows are packed as often as they occur.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = encoder(tokenizer), TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # (key, start, ids, tokens of the document)
        rows: list[tuple] = []

        def place(piece: tuple, start: int, n: int, at: int, offset: int) -> None:
            rows.append((piece[0], piece[1] + start, n, piece[2][start : start + n].tobytes(), piece[3], at, offset))

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 7
            rows.clear()
            return pa.record_batch([pa.array(columns[0], key_type), *(pa.array(c, pa.binary() if i == 2 else pa.int64()) for i, c in enumerate(columns[1:]))], ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def settle(size: int, count: int) -> None:
            nonlocal held, sequence
            dealt, left = deal(np.array([len(p[2]) for p in held], np.int64), count, size)
            for piece, start, n, at, offset in dealt:
                place(held[piece], start, n, sequence + at, offset)
            sequence += count
            held = [(held[p][0], held[p][1] + start, held[p][2][start : start + n], held[p][3]) for p, start, n in left]

        for b in batches:
            key_type = b.column(0).type
            for who, text in zip(b.column(0).to_pylist(), pc.fill_null(b.column(1), "")):
                ids = np.append(encode(text.as_py()), np.array([end], "<u4"))
                whole = len(ids) // length * length
                for start in range(0, whole, length):
                    place((who, 0, ids, len(ids)), start, length, sequence, 0)
                    sequence += 1
                if whole < len(ids):
                    held.append((who, whole, ids[whole:], len(ids)))
                if len(held) >= window:
                    settle(length, sum(len(p[2]) for p in held) // length)
                if len(rows) >= window:
                    yield out()
        settle(length, sum(len(p[2]) for p in held) // length)
        size = length
        while held:
            if sum(len(p[2]) for p in held) >= size:
                settle(size, 1)
            size //= 2
        if rows:
            yield out()

    packed = docs.select(key, "text").mapInArrow(run, f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("key", key)


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """The named file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
