"""Uniform shuffle of rows into shards of exact sizes.

How many rows each input block sends to each shard is drawn first: a
communication matrix with the law of a uniform permutation, which is multivariate
hypergeometric.  Each block then permutes its rows and cuts them by its line of the
matrix, and each shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortseq.session import stored

#: Rows of a shard that are ordered in one task, about.
CELL = 4096


def hypergeometric(draw: np.random.Generator, good: int, total: int, taken: int) -> int:
    """How many of ``good`` among ``total`` items are in a sample of ``taken``.

    The probabilities around the mode follow from their exact ratios, so any number of
    items will do.
    """
    low, high = max(0, taken - (total - good)), min(taken, good)
    mode = min(max((taken + 1) * (good + 1) // (total + 2), low), high)
    reach = 40 + int(12 * np.sqrt(taken * (good / total) * (1 - good / total)))
    up, down = np.arange(mode, min(high, mode + reach), dtype=float), np.arange(mode, max(low, mode - reach), -1, dtype=float)
    rise = (good - up) * (taken - up) / ((up + 1) * (total - good - taken + up + 1))
    fall = down * (total - good - taken + down) / ((good - down + 1) * (taken - down + 1))
    weight = np.concatenate([np.cumprod(fall)[::-1], [1.0], np.cumprod(rise)])
    sums = np.cumsum(weight)
    return mode - len(down) + int(np.searchsorted(sums, draw.random() * sums[-1], "right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; lines add up to ``blocks`` and columns to ``shards``."""
    draw, room, matrix = np.random.default_rng(seed), list(shards), []
    for rows in blocks:
        left, line = sum(room), []
        for at, free in enumerate(room):
            sent = hypergeometric(draw, free, left, rows) if rows and free else 0
            line.append(sent)
            rows, left, room[at] = rows - sent, left - free, free - sent
        matrix.append(line)
    return matrix


def shuffled_shards(rows: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps in a shard).

    Every assignment of rows to places is equally likely, and shard sizes differ by one
    at most.  All rows count alike, whatever they hold: nulls, ties and repeated rows
    make no difference.  Pass the columns that identify a row and not its text, as they
    are written once and exchanged twice.  Only the row counts of the input's
    partitions go through the driver.
    """
    spark = rows.sparkSession
    names = rows.columns
    rows = rows.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("at"))
    rows = stored(spark, rows, "blocks")
    blocks = sorted((r.block, r.n) for r in rows.groupBy("block").agg(F.count("*").alias("n")).collect())
    total = sum(n for _, n in blocks)
    matrix = communication_matrix([n for _, n in blocks], [total // shards + (i < total % shards) for i in range(shards)], seed)
    ends = [(block, [int(e) for e in np.cumsum(line)]) for (block, _), line in zip(blocks, matrix)]

    local = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "at"), "at"))
    sent = rows.withColumn("local", local).join(spark.createDataFrame(ends, "block int, ends array<long>"), "block")
    sent = sent.withColumn("shard", F.size(F.filter("ends", lambda e: e < F.col("local"))))

    # A shard is ordered by a second hash: first its cells, which its leading bits name, then the rows of each cell.
    bits = max(0, total // shards // CELL).bit_length()
    order = F.xxhash64(F.lit(seed + 1), "at")
    sent = stored(spark, sent.select("row", "at", "shard", order.alias("order"), (F.shiftrightunsigned(order, 64 - bits) if bits else F.lit(0)).cast("long").alias("cell")), "sent")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = sent.groupBy("shard", "cell").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("order", "at"))
    placed = sent.withColumn("within", within).join(cells, ["shard", "cell"])
    return placed.select("row.*", "shard", (F.col("before") + F.col("within") - 1).alias("slot"))
