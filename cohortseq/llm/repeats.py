"""Periodic runs of words: stretches in which a phrase follows itself at least four times.

Stretches are found through a dictionary of basic factors, which gives equal numbers to
equal word sequences of one, two, four and further powers of two words.  Where a sequence
of ``size`` words comes again within ``size`` words, and does so at the next words too,
its occurrences are in arithmetic progression, and their distance is the period of a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortseq.llm.words import TOKEN_BYTES, buffer, slices

#: Least words of a run, and least repetitions of its period.
LEAST_WORDS, LEAST_TIMES = 6, 4


def tokens(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """(how many tokens all texts before each one hold, and all of them together; the tokens), ASCII white space apart."""
    data, offsets = buffer(column)
    inside = TOKEN_BYTES[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][np.diff(offsets) > 0]
    first[edges] = inside[edges]
    before = np.concatenate([[0], np.cumsum(first)])[offsets]
    starts = np.append(np.cumsum(inside)[first] - 1, inside.sum()).astype(np.int64)
    return before, pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(data[inside])])


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run, by start, then period; equal ``words`` have equal numbers, and ``text`` never falls.

    A run's period is the smallest one, and no neighbouring word of the same text continues it.
    """
    n, size, found = len(words), 1, []
    at = np.arange(n)
    key = text * (words.max(initial=0) + 1) + words
    while len(at):
        # Number the factors that start at ``at``, and look for each one's next occurrence.
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        again = ordered[1:] == ordered[:-1]
        name = np.empty(len(at), np.int64)
        name[order] = np.concatenate([[0], np.cumsum(~again)])
        gap = np.zeros(len(at), np.int64)
        gap[order[:-1]] = np.where(again, np.diff(at[order]), 0)

        # Longer periods wait for longer factors, so each run is proposed by one size only.  Every place at which
        # a run's factor still fits twice has its period as gap; the last of them tells how far the run extends.
        near = np.flatnonzero((gap > size // 2) & (gap <= size))
        new = np.ones(len(near), bool)
        new[1:] = (np.diff(at[near]) != 1) | (np.diff(gap[near]) != 0)
        first, last = near[new], near[np.append(new, True)[1:]]
        period = gap[first]
        length = at[last] + size + period - at[first]
        whole = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        found.append((at[first][whole], length[whole], period[whole]))

        # A factor of twice the size can recur only where both of its halves do.
        repeated = np.zeros(len(at), bool)
        repeated[order[1:]] |= again
        repeated[order[:-1]] |= again
        named = np.full(n + size, -1)
        named[at[repeated]] = name[repeated]
        at, name = at[repeated], name[repeated]
        half = named[at + size]
        both = half >= 0
        both[both] = text[at[both]] == text[at[both] + size]
        at, key, size = at[both], name[both] * n + half[both], 2 * size
    start, length, period = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def describe(column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """(runs, text without their repetitions) of each text."""
    before, words = tokens(column)
    text = np.repeat(np.arange(len(column)), np.diff(before))
    start, length, period = find_runs(words.dictionary_encode().indices.to_numpy().astype(np.int64), text)
    owner = text[start]
    runs = pa.StructArray.from_arrays([pa.array(start - before[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(column) + 1)).astype(np.int32), runs)

    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, start + period, 1)
    np.add.at(covered, start + length, -1)
    kept = np.cumsum(covered)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[before]
    lists = pa.LargeListArray.from_arrays(left, words.filter(pa.array(kept)))
    return runs, pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string())


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs``, an array of (start, length, period) in words, and ``collapsed``.

    Words are separated by ASCII white space and compared as they are.  A run has a length
    of six words and four periods at least.  ``collapsed`` holds the words that no run
    covers after its first period, joined by one space.  A null or empty text has no runs
    and an empty ``collapsed``.  Columns of these two names are replaced.
    """
    docs = docs.drop("runs", "collapsed")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            runs, collapsed = describe(batch.column(batch.schema.get_field_index(text)))
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, collapsed.cast(pa.string())], [*batch.schema.names, "runs", "collapsed"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(work, f"{fields}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
