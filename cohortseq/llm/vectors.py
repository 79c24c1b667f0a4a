"""What exact searches over vectors have in common: valid rows, Arrow columns as matrices, blocks of groups, best rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortseq.session import stored

#: Products of vectors up to this squared length are exact in floating point.
EXACT = 2**52


def whole_vectors(vectors: DataFrame, vector: str, scale: float, **columns: Column) -> tuple[DataFrame, int, float]:
    """((row, v, ``columns``) of valid vectors as floor(scale * x), their greatest size, their greatest squared length).

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    valid = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    found = vectors.where(valid).select(F.monotonically_increasing_id().alias("row"), whole.alias("v"), *(c.alias(name) for name, c in columns.items()))
    found = stored(vectors.sparkSession, found, "vectors")
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    return found, *found.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.coalesce(F.max(norm), F.lit(0.0))).first()


def matrix(column: pa.Array | pa.ChunkedArray, width: int, exact: bool) -> np.ndarray:
    """One line per vector, filled up with zeros; whole numbers of 64 bits where floats would not be ``exact``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.float64 if exact else np.int64)
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


def lifted(v: np.ndarray, ceiling: float) -> np.ndarray:
    """Vectors with one more component, which makes their squared lengths equal ``ceiling``."""
    v = v.astype(float)
    return np.column_stack([v, np.sqrt(np.maximum(0, ceiling - (v * v).sum(axis=1)))])


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row to every point."""
    square = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(square, 0))


def places(counts: list[tuple[int, int]], groups: int, size: int) -> tuple[list[int], list[int]]:
    """(first block, number of blocks) of each group, given (group, rows) for those that have any.

    Neighbouring groups share a block of about ``size`` rows, and a larger group is cut into several.
    """
    first, parts, block, room = [0] * groups, [1] * groups, 0, size
    for group, n in sorted(counts):
        if n > room:
            block, room = block + (room < size), size
        first[group], parts[group] = block, -(-n // size)
        room -= n
        if room <= 0:
            block, room = block + parts[group], size
    return first, parts


def best_of(ask: np.ndarray, score: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best entries of every ask, by score, then by smaller id."""
    order = np.lexsort((rows, ids, -score, ask))
    ask = ask[order]
    first = np.concatenate([[True], ask[1:] != ask[:-1]])[: len(ask)]
    return order[np.arange(len(ask)) - np.flatnonzero(first)[np.cumsum(first) - 1] < k]
