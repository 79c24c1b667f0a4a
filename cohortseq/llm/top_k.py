"""Exact search for the greatest inner products, with candidates ruled out by pivots.

Rows are grouped by their nearest pivot, and a table holds how far the rows of every
group lie from every pivot, as ranges.  By the triangle inequality, the greatest gap
between a query's distance to a pivot and a group's range bounds the query's distance
to the whole group from below.  Queries take groups in the order of this bound, until it
rules out all that remain.

Candidates get one more component that makes all their lengths equal, and queries one
of 0, so the greatest inner product belongs to the nearest candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortseq.llm.vectors import EXACT, best_of, distances, lifted, matrix, places, whole_vectors
from cohortseq.session import stored

#: Rows, and queries, that one task compares; queries that are compared at once; pivots.
BLOCK, TILE, PIVOTS = 8192, 1024, 128


def limits(queries: np.ndarray, pivots: np.ndarray, ranges: np.ndarray, ceiling: float) -> np.ndarray:
    """The greatest inner product that each query (line) can have with a row of each group (column).

    ``ranges`` holds (least, greatest) distance by pivot and group; a group without rows has an empty range.
    """
    to = distances(np.column_stack([queries, np.zeros(len(queries))]), pivots)
    gap = np.zeros((len(queries), ranges.shape[2]))
    for i in range(len(pivots)):
        np.maximum(gap, np.maximum(ranges[0, i] - to[:, i, None], to[:, i, None] - ranges[1, i]), out=gap)
    # Rounding must not rule out a row.
    slack = 1 + 1e-6 * (ceiling + (queries * queries).sum(axis=1)[:, None])
    return ((queries * queries).sum(axis=1)[:, None] + ceiling - gap**2) / 2 + slack


def search(queries: dict[str, np.ndarray], limit: np.ndarray, rows: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of the query, place of the row, score) of each query's ``k`` best rows that score at least its ``low``.

    Each query goes through the groups by falling ``limit``, one at first and then twice
    as many at a time, and is done when its k-th score is above the limit of the next.
    """
    found = [np.zeros(0, np.int64), np.zeros(0, np.int64), queries["low"][:0]]
    low, members = queries["low"].copy(), {g: np.flatnonzero(rows["group"] == g) for g in np.unique(rows["group"])}
    held = np.array(list(members), np.int64)
    turn = np.empty((len(limit), len(held)), np.int64)
    np.put_along_axis(turn, np.argsort(-limit[:, held], axis=1, kind="stable"), np.arange(len(held))[None], axis=1)
    start, stop = 0, 1
    while start < len(held):
        for column, (group, here) in enumerate(members.items()):
            now = np.flatnonzero((turn[:, column] >= start) & (turn[:, column] < stop) & (limit[:, group] >= low))
            for at in range(0, len(now), TILE):
                ask = now[at : at + TILE]
                score = queries["v"][ask] @ rows["v"][here].T
                q, r = np.nonzero((score >= low[ask, None]) & (queries["own"][ask, None] != rows["row"][here]))
                found = [np.concatenate(pair) for pair in zip(found, (ask[q], here[r], score[q, r]))]
                # Most entries are soon beaten, so they are sorted only once there are many.
                if len(found[0]) > 4 * k * len(low):
                    found, low = _keep(found, low, rows, k)
        found, low = _keep(found, low, rows, k)
        start, stop = stop, 3 * stop
    return tuple(found)


def _keep(found: list[np.ndarray], low: np.ndarray, rows: dict[str, np.ndarray], k: int) -> tuple[list[np.ndarray], np.ndarray]:
    best = best_of(found[0], found[2], rows["id"][found[1]], rows["row"][found[1]], k)
    found, low = [part[best] for part in found], low.copy()
    ask, count = np.unique(found[0], return_counts=True)
    last = np.cumsum(count) - 1
    low[ask[count == k]] = found[2][last[count == k]]
    return found, low


def greatest_products(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0, k: int = 20, pivots: int = PIVOTS, block: int = BLOCK) -> DataFrame:
    """(query_id, rank, key, score): for each query row, the ``k`` other rows of the greatest inner product.

    Components count as floor(scale * x).  Ties go to the smaller key.  Rows with a null
    key, or a vector that is null or holds a null or non-finite component, take no part;
    shorter vectors count as filled up with zeros.  A repeated row is a candidate of its
    own.  With fewer than ``k`` candidates all are returned.

    A query first meets the rows of its own group.  Its k-th score there tells which other
    groups can hold better ones, and it is sent to their blocks only.
    """
    spark = vectors.sparkSession
    kind = vectors.schema[key].dataType.simpleString()
    found, width, ceiling = whole_vectors(vectors.where(F.col(key).isNotNull()), vector, scale, id=F.col(key), asks=F.coalesce(is_query, F.lit(False)))
    exact = ceiling < EXACT
    lines = lambda table: matrix(table.column("v"), width, exact)
    chosen = found.orderBy(F.xxhash64("row"), "row").limit(pivots).select("v").toArrow()
    points = np.unique(lifted(lines(chosen), ceiling), axis=0) if len(chosen) else np.zeros((1, width + 1))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            group = distances(lifted(lines(b), ceiling), points).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(group)], [*b.schema.names, "group"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            far, group = distances(lifted(lines(b), ceiling), points), b.column("group").to_numpy()
            for g in np.unique(group):
                part = far[group == g]
                yield pa.record_batch({"group": np.full(len(points), g), "pivot": np.arange(len(points)), "least": part.min(axis=0), "most": part.max(axis=0)})

    rows = stored(spark, found.mapInArrow(assign, f"row long, v array<long>, id {kind}, asks boolean, group long"), "groups")
    ranges = np.stack([np.full((len(points),) * 2, np.inf), np.full((len(points),) * 2, -np.inf)])
    spans = rows.select("v", "group").mapInArrow(measure, "group long, pivot long, least double, most double")
    for r in spans.groupBy("group", "pivot").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
        ranges[:, r.pivot, r.group] = r.least, r.most
    first, parts = places([tuple(r) for r in rows.groupBy("group").count().collect()], len(points), block)
    blocks = spark.createDataFrame([(i, a, n) for i, (a, n) in enumerate(zip(first, parts))], "group long, first int, parts int")
    rows = rows.join(F.broadcast(blocks), "group").withColumn("block", F.col("first") + F.pmod(F.xxhash64("row"), "parts").cast("int"))

    def bounds(v: np.ndarray) -> np.ndarray:
        return limits(v, points, ranges, ceiling) if exact else np.full((len(v), len(points)), 2**63 - 1)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            open_groups = bounds(lines(b)) >= b.column("low").to_numpy()[:, None]
            sent = [sorted({first[g] + i for g in np.flatnonzero(line) for i in range(parts[g])}) for line in open_groups]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(sent, pa.list_(pa.int32()))], [*b.schema.names, "blocks"])

    def meet(asks: pa.Table, given: pa.Table) -> pa.Table:
        q, r, score = (np.zeros(0, np.int64),) * 3
        ids, row, ask = given.column("id"), given.column("row").to_numpy(), asks.column("own").to_numpy()
        if len(asks) and len(given):
            number = np.float64 if exact else np.int64
            queries = {"own": ask, "low": asks.column("low").to_numpy().astype(number), "v": lines(asks)}
            q, r, score = search(queries, bounds(queries["v"]), {"row": row, "id": ids.to_numpy(), "group": given.column("group").to_numpy(), "v": lines(given)}, k)
        return pa.table([pa.array(ask[q], pa.int64()), pa.array(row[r], pa.int64()), ids.take(pa.array(r)), pa.array(score.astype(np.int64))], ["own", "row", "id", "score"])

    def best(asks: DataFrame) -> DataFrame:
        """(own, row, id, score, rank) of the best rows for asks (own, v, low, block)."""
        cuts = -(-asks.count() // block) or 1
        asks = asks.select("own", "v", "low", "block", F.pmod(F.xxhash64("own"), F.lit(cuts)).cast("int").alias("cut"))
        given = rows.select("row", "id", "v", "group", "block", F.explode(F.sequence(F.lit(0), F.lit(cuts - 1))).alias("cut"))
        given = given.toDF(*given.columns)  # columns of its own: both sides come from one table
        part = asks.groupBy("block", "cut").cogroup(given.groupBy("block", "cut")).applyInArrow(meet, f"own long, row long, id {kind}, score long")
        rank = F.row_number().over(Window.partitionBy("own").orderBy(F.desc("score"), "id", "row"))
        return part.withColumn("rank", rank).where(F.col("rank") <= k)

    queries = rows.where("asks").select(F.col("row").alias("own"), F.col("id").alias("query_id"), "v", "block")
    near = best(queries.withColumn("low", F.lit(-(2**63)))).where(F.col("rank") == k).select("own", F.col("score").alias("low"))
    asks = queries.drop("query_id", "block").join(near, "own", "left").select("own", "v", F.coalesce("low", F.lit(-(2**63))).alias("low"))
    asks = stored(spark, asks.mapInArrow(route, "own long, v array<long>, low long, blocks array<int>"), "routed")
    found = best(asks.withColumn("block", F.explode("blocks")))
    return found.join(queries.select("own", "query_id"), "own").select("query_id", "rank", F.col("id").alias(key), "score")
