"""Hard negatives: rows of another label that are almost as near to an anchor as its own kind.

Rows are kept in a tree whose nodes hold several split points; a row belongs to the
nearest one.  Each split point also stores how far from it the rows of every sibling's
subtree lie, as a range.  What an anchor looks for has scores in a window, so it lies in
an annulus around the anchor, and a subtree whose range the annulus can't meet is left
out.  Rows in the remaining leaves are compared exactly.

Inner products become distances by one more component, which makes all rows equally
long and is 0 for anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortseq.llm.vectors import EXACT, best_of, distances, lifted, matrix, places, whole_vectors
from cohortseq.session import stored

#: Rows that the tree is fitted on, split points of a node, and sampled rows that a leaf holds at most.
SAMPLE, WAYS, LEAF = 16_384, 16, 64
#: Rows, and anchors, that one task compares; anchors that are compared at once.
BLOCK, TILE = 8192, 512
_LEAST, _MOST = -(2**63), 2**63 - 1


class Tree:
    """``nodes`` holds (split points, children); a child is the number of a node, or ~number of a leaf."""

    def __init__(self, sample: np.ndarray, ways: int = WAYS, leaf: int = LEAF):
        draw = np.random.default_rng(0)
        self.nodes, self.leaves, self.ranges = [], 0, {}
        open_children = [(np.unique(sample, axis=0), None, 0)]
        for rows, parent, place in open_children:
            if len(rows) <= leaf and parent is not None or len(rows) < 2:
                number, self.leaves = ~self.leaves, self.leaves + 1
            else:
                number = len(self.nodes)
                points = self._far_apart(rows[draw.permutation(len(rows))[: 3 * ways]], ways)
                self.nodes.append((points, [0] * len(points)))
                near = distances(rows, points).argmin(axis=1)
                open_children += [(rows[near == i], number, i) for i in range(len(points))]
            if parent is not None:
                self.nodes[parent][1][place] = number
        self.leaves = max(self.leaves, 1)

    @staticmethod
    def _far_apart(rows: np.ndarray, ways: int) -> np.ndarray:
        chosen, far = [0], distances(rows, rows[:1])[:, 0]
        while len(chosen) < min(ways, len(rows)):
            chosen.append(int(far.argmax()))
            far = np.minimum(far, distances(rows, rows[chosen[-1:]])[:, 0])
        return rows[chosen]

    def descend(self, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, float, float]]]:
        """(leaf of each row, (node, split point, child, least and greatest distance) of all that was passed)."""
        at, ranges = np.zeros(len(rows), np.int64), []
        for number, (points, children) in enumerate(self.nodes):
            here = np.flatnonzero(at == number)
            if not len(here):
                continue
            far = distances(rows[here], points)
            near = far.argmin(axis=1)
            at[here] = np.array(children)[near]
            for j in np.unique(near):
                part = far[near == j]
                ranges += [(number, i, int(j), float(a), float(b)) for i, (a, b) in enumerate(zip(part.min(axis=0), part.max(axis=0)))]
        return (~at if self.nodes else at), ranges

    def reach(self, asks: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Which leaves (columns) can hold rows between ``near`` and ``far`` from each of ``asks`` (rows)."""
        found, alive = np.zeros((len(asks), self.leaves), bool), {0: np.ones(len(asks), bool)}
        if not self.nodes:
            return ~found
        for number, (points, children) in enumerate(self.nodes):
            least, most = np.full((2, len(points), len(points)), [[[math.inf]], [[-math.inf]]])
            for (i, j), (a, b) in self.ranges.get(number, {}).items():
                least[i, j], most[i, j] = a, b
            to = distances(asks, points)
            slack = 1e-6 * (1 + to + far[:, None])
            lower, upper = np.maximum(to - far[:, None], near[:, None] - to) - slack, to + far[:, None] + slack
            meets = ((lower[:, :, None] <= most) & (upper[:, :, None] >= least)).all(axis=1) & alive[number][:, None]
            for j, child in enumerate(children):
                if child < 0:
                    found[:, ~child] = meets[:, j]
                else:
                    alive[child] = meets[:, j]
        return found


def compare(asks: dict[str, np.ndarray], reached: np.ndarray, rows: dict[str, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number of the ask, place of the row, score) of each ask's ``k`` best rows in the leaves it reaches.

    An ask takes rows of its own label if ``same`` is set and of other ones if not, with
    scores from ``low`` to ``high``.
    """
    found = [np.zeros(0, np.int64), np.zeros(0, np.int64), asks["low"][:0]]
    low = asks["low"].copy()
    for leaf in np.unique(rows["leaf"]):
        here = np.flatnonzero(rows["leaf"] == leaf)
        wanted = np.flatnonzero(reached[:, leaf])
        for at in range(0, len(wanted), TILE):
            ask = wanted[at : at + TILE]
            score = asks["v"][ask] @ rows["v"][here].T
            fits = (score >= low[ask, None]) & (score <= asks["high"][ask, None])
            fits &= (asks["label"][ask, None] == rows["label"][here]) == asks["same"][ask, None]
            fits &= asks["own"][ask, None] != rows["row"][here]
            a, r = np.nonzero(fits)
            found = [np.concatenate(pair) for pair in zip(found, (ask[a], here[r], score[a, r]))]
            best = best_of(found[0], found[2], rows["id"][found[1]], rows["row"][found[1]], k)
            found = [part[best] for part in found]
            # An ask with k rows needs no worse ones.
            full, count = np.unique(found[0], return_counts=True)
            last = np.cumsum(count) - 1
            low[full[count == k]] = found[2][last[count == k]]
    return tuple(found)


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   scale: float = 256.0, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components count as floor(scale * x), and a row's score is its inner product with the
    anchor; higher scores come first, then smaller keys.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each of them, the negatives are the
    ``negatives`` best rows of other labels that score at most as high, and at least
    ``percent`` hundredths as high.  With fewer rows than that all are returned.

    Rows with a null key or label, or a vector that is null or holds null or non-finite
    components, take no part; shorter vectors count as filled up with zeros.  A repeated
    row is a row of its own.  Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    vectors = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull())
    found, width, ceiling = whole_vectors(vectors, vector, scale, id=F.col(key).cast("long"), label=F.col(label).cast("long"), asks=F.coalesce(is_anchor, F.lit(False)))
    exact = ceiling < EXACT
    lines = lambda table: matrix(table.column("v"), width, exact)
    tree = Tree(lifted(lines(found.orderBy(F.xxhash64("row"), "row").limit(SAMPLE).select("v").toArrow()), ceiling))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf, _ = tree.descend(lifted(lines(b), ceiling))
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf)], [*b.schema.names, "leaf"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            _, ranges = tree.descend(lifted(lines(b), ceiling))
            if ranges:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*ranges)], ["node", "i", "j", "least", "most"])

    rows = stored(spark, found.mapInArrow(assign, "row long, v array<long>, id long, label long, asks boolean, leaf long"), "leaves")
    ranges = rows.select("v").mapInArrow(measure, "node long, i long, j long, least double, most double")
    for r in ranges.groupBy("node", "i", "j").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
        tree.ranges.setdefault(r.node, {})[r.i, r.j] = (r.least, r.most)

    first, parts = places([tuple(r) for r in rows.groupBy("leaf").count().collect()], tree.leaves, BLOCK)
    blocks = spark.createDataFrame([(i, a, n) for i, (a, n) in enumerate(zip(first, parts))], "leaf long, first int, parts int")
    rows = rows.join(F.broadcast(blocks), "leaf").withColumn("block", F.col("first") + F.pmod(F.xxhash64("row"), "parts").cast("int"))

    def route(home: bool):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                v = lines(b).astype(float)
                if home:
                    reached = np.arange(tree.leaves) == b.column("leaf").to_numpy()[:, None]
                elif exact:
                    square = (v * v).sum(axis=1) + ceiling
                    near, far = (np.sqrt(np.maximum(0, square - 2 * b.column(c).to_numpy().astype(float))) for c in ("high", "low"))
                    reached = tree.reach(np.column_stack([v, np.zeros(len(v))]), near, far)
                else:
                    reached = np.ones((len(v), tree.leaves), bool)
                leaves = [np.flatnonzero(line) for line in reached]
                blocks = [sorted({first[leaf] + i for leaf in line for i in range(parts[leaf])}) for line in leaves]
                lists = [pa.array(leaves, pa.list_(pa.int64())), pa.array(blocks, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([*b.columns, *lists], [*b.schema.names, "leaves", "blocks"])

        return work

    def search(asks: pa.Table, given: pa.Table, k: int) -> pa.Table:
        kind = np.float64 if exact else np.int64
        ask = {c: asks.column(c).to_numpy() for c in ("ask", "own", "label", "same")} | {c: asks.column(c).to_numpy().astype(kind) for c in ("low", "high")}
        row = {c: given.column(c).to_numpy() for c in ("row", "id", "label", "leaf")}
        leaves = asks.column("leaves").combine_chunks() if len(asks) else pa.array([], pa.list_(pa.int64()))
        reached = np.zeros((len(asks), tree.leaves), bool)
        reached[np.repeat(np.arange(len(asks)), np.diff(leaves.offsets.to_numpy())), leaves.flatten().to_numpy()] = True
        if len(asks) and len(given):
            a, r, score = compare(ask | {"v": lines(asks)}, reached, row | {"v": lines(given)}, k)
        else:
            a, r, score = (np.zeros(0, np.int64),) * 3
        columns = ask["ask"][a], row["row"][r], row["id"][r], score.astype(np.int64)
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["ask", "row", "id", "score"])

    def best(asks: DataFrame, k: int, home: bool = False) -> DataFrame:
        """(ask, row, id, score, rank) of the ``k`` best rows of each ask (ask, own, label, v, leaf, same, low, high)."""
        cuts = -(-asks.count() // BLOCK) or 1
        fields = "ask long, own long, label long, v array<long>, leaf long, same boolean, low long, high long"
        sent = asks.selectExpr("ask", "own", "label", "v", "leaf", "same", "low", "high").mapInArrow(route(home), f"{fields}, leaves array<long>, blocks array<int>")
        sent = sent.withColumn("cut", F.pmod(F.xxhash64("ask"), F.lit(cuts)).cast("int")).withColumn("block", F.explode("blocks")).drop("blocks")
        given = rows.select("row", "id", "label", "v", "leaf", "block", F.explode(F.sequence(F.lit(0), F.lit(cuts - 1))).alias("cut"))
        part = sent.groupBy("block", "cut").cogroup(given.groupBy("block", "cut")).applyInArrow(lambda a, g: search(a, g, k), "ask long, row long, id long, score long")
        rank = F.row_number().over(Window.partitionBy("ask").orderBy(F.desc("score"), "id", "row"))
        return part.withColumn("rank", rank).where(F.col("rank") <= k)

    anchors = rows.where("asks").select("row", "id", "label", "v", "leaf")
    asks = anchors.select(F.col("row").alias("ask"), F.col("row").alias("own"), "label", "v", "leaf", F.lit(True).alias("same"), F.lit(_LEAST).alias("low"), F.lit(_MOST).alias("high"))
    # The rows in an anchor's own leaf tell how near the others must be.
    near = best(asks, positives, home=True).where(F.col("rank") == positives).select("ask", F.col("score").alias("bound"))
    asks = asks.join(near, "ask", "left").withColumn("low", F.coalesce("bound", "low"))
    chosen = best(asks, positives).where("score >= 0").select(F.col("ask").alias("own"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    chosen = stored(spark, chosen.withColumn("ask", F.monotonically_increasing_id()), "positives")

    low = F.expr(f"(positive_score * {percent} + 99) div 100")
    asks = chosen.join(anchors.withColumnRenamed("row", "own"), "own").select("ask", "own", "label", "v", "leaf", F.lit(False).alias("same"), low.alias("low"), F.col("positive_score").alias("high"))
    hard = best(asks, negatives).select("ask", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = chosen.join(anchors.select(F.col("row").alias("own"), F.col("id").alias("anchor_id")), "own")
    return hard.join(named, "ask").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
