"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

A document is a weighted set: each five-word shingle weighs its count times its
inverse document frequency.  Improved consistent weighted sampling (Ioffe, 2010)
draws one (shingle, level) per hash function, and two documents draw the same
one with probability equal to their weighted Jaccard similarity.  Draws are
banded to find candidates, which are then verified on their whole texts.

Draws can miss a link.  So classes are completed by an exact search: with shingles in one
order, rare ones first, two texts as similar as the threshold share one among the first of
both.  Where such a shingle meets in different classes, the weight before it in either text
shows whether the two can still be similar enough.  So do the outlines of both, weights added up
by hash.  Neither rules out a link.  Only texts that pass both are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortseq.llm import words
from cohortseq.llm.components import components
from cohortseq.session import stored

WIDTH = 5
#: Samples of a document, bands, and the samples that make up a band.  A sample serves several bands.  A pair of
#: similarity 0.8 then meets in some band in 98.8 of 100 cases, one of 0.85 in 99.8, one of 0.6 in 55.
SAMPLES, BANDS, ROWS = 40, 40, 7
#: A shingle in at least this share of all documents is common: its document frequency is counted and lowers its weight.
#: All rarer ones weigh as one of exactly this share.  At most (shingles of a mean document / share) shingles are common.
COMMON_SHARE = 0.01
#: Shingles in at least this share of all documents come last, by frequency, in the exact search.  This affects its speed only.
FREQUENT_SHARE = 0.001
#: Parts, a power of two, that the exact search deals shingles out to.  This affects its speed only.
PARTS = 1024
#: Sums of weights in a text's outline.
OUTLINE = 256

_QUANTILES = (np.arange(4096) + 0.5) / 4096
_X = np.linspace(0, 20, 200_001)
_GAMMA = np.interp(_QUANTILES, 1 - (1 + _X) * np.exp(-_X), _X)
#: An odd factor for each hash function.
_FACTORS = np.random.default_rng(1).integers(0, 1 << 63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)
_R, _INV_R, _LN_C = _GAMMA.astype(np.float32), (1 / _GAMMA).astype(np.float32), np.log(_GAMMA).astype(np.float32)


def counted(column: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle, count) of the distinct shingles of each text, sorted by text and shingle."""
    doc, shingle = words.shingles(column, width)
    # The text number takes the high bits, so one sort groups both.
    bits = np.uint64(max(1, int(len(column)).bit_length()))
    keys = np.sort((doc.astype(np.uint64) << (np.uint64(64) - bits)) | (shingle >> bits))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    keys, count = keys[first], np.diff(np.concatenate([first, [len(keys)]]))
    # 40 bits of a shingle are kept, whatever the number of texts beside it.
    return (keys >> (np.uint64(64) - bits)).astype(np.int64), (keys << bits) >> np.uint64(24), count


def common_shingles(docs: DataFrame, share: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingle, share of documents) of those in at least ``share`` of all documents, sorted.

    A shingle that frequent overall repeats within some run of documents.  Each
    run names such shingles; a second scan counts them over all documents.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def out() -> pa.RecordBatch:
            shingle, count = np.unique(np.concatenate(held), return_counts=True)
            keep = count >= max(2, share * n / 2)
            return pa.record_batch({"shingle": shingle[keep].astype(np.int64), "n": count[keep].astype(np.int64)})

        for b in words.slices(batches):
            held.append(counted(b.column("text"), width)[1])
            n += b.num_rows
            if sum(map(len, held)) > 2_000_000:
                yield out()
                held, n = [], 0
        if held:
            yield out()

    texts, total = docs.select("text"), docs.count()
    found = texts.mapInArrow(repeated, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    named = np.sort(np.array([r[0] for r in found.where(F.col("n") >= share * total / 2).select("shingle").collect()], np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(named) + 1, np.int64)
        for b in words.slices(batches):
            shingle = counted(b.column("text"), width)[1]
            at = np.searchsorted(named, shingle)
            at[at == len(named)] = 0
            sums += np.bincount(at[named[at] == shingle], minlength=len(sums))
        hit = np.flatnonzero(sums)
        yield pa.record_batch({"shingle": named[hit].astype(np.int64), "n": sums[hit]})

    if not len(named):
        return named, np.zeros(0)
    exact = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= share * total)
    rows = sorted((r[0], r[1] / total) for r in exact.collect())
    return np.array([r[0] for r in rows], np.uint64), np.array([r[1] for r in rows])


class Weights:
    """TF-IDF weight of shingles: count times ln(1 + 1 / share of documents)."""

    def __init__(self, common: tuple[np.ndarray, np.ndarray], share: float):
        self.shingle, self.idf, self.rare = common[0], np.log1p(1 / common[1]).astype(np.float32), np.float32(np.log1p(1 / share))

    def __call__(self, shingle: np.ndarray, count: np.ndarray) -> np.ndarray:
        idf = np.full(len(shingle), self.rare, np.float32)
        if len(self.shingle) and len(shingle):
            at = np.searchsorted(self.shingle, shingle)
            at[at == len(self.shingle)] = 0
            hit = self.shingle[at] == shingle
            idf[hit] = self.idf[at[hit]]
        return idf * count.astype(np.float32)


def samples(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, draws: int) -> tuple[np.ndarray, np.ndarray]:
    """(texts that have shingles, their ``draws`` consistent weighted samples as hashes)."""
    first = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
    size, ln_w = np.diff(np.concatenate([first, [len(doc)]])), np.log(weight)
    out = np.empty((len(first), draws), np.uint64)
    run = np.repeat(np.arange(len(first)), size)
    for k in range(draws):
        z = words.mix(words.mix(shingle * _FACTORS[k]))
        i = (z & np.uint64(4095)).astype(np.int16)
        beta = (z >> np.uint64(40)).astype(np.float32) * np.float32(2**-24)
        level = np.floor(ln_w * _INV_R[i] + beta)
        ln_a = _LN_C[((z >> np.uint64(12)) & np.uint64(4095)).astype(np.int16)] - _R[i] * (level - beta + np.float32(1))
        at = np.flatnonzero(ln_a == np.repeat(np.minimum.reduceat(ln_a, first), size))
        at = at[np.concatenate([[True], run[at][1:] != run[at][:-1]])]
        out[:, k] = words.mix(shingle[at] * np.uint64(0x2545F4914F6CDD1D) + level[at].astype(np.int64).astype(np.uint64))
    return doc[first], out


def leading(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(text number, place) of those shingles of each text of which one is shared with every text at least ``threshold`` similar.

    All texts order their shingles alike, by frequency and hash.  If the first common shingle of two texts comes
    where less than ``threshold`` of a text's weight is left, they share too little.  A place is the shingle
    (40 bits), the share of the text's weight that comes before it (12 bits, in 4096ths) and the text's weight (12 bits,
    128 times its binary logarithm), packed as one number since there are many.
    """
    rank = np.zeros(len(doc), np.int64)
    if len(frequent[0]) and len(doc):
        place = np.empty(len(frequent[0]), np.int64)
        place[np.lexsort(frequent)] = np.arange(1, len(place) + 1)
        at = np.searchsorted(frequent[0], shingle)
        at[at == len(place)] = 0
        rank = np.where(frequent[0][at] == shingle, place[at], 0)
    order = np.argsort(doc.astype(np.int64) << 32 | rank, kind="stable")
    total = np.bincount(doc, weight)
    before = np.cumsum(weight[order], dtype=np.float64) - weight[order]
    before -= (np.cumsum(total) - total)[doc[order]]
    before /= total[doc[order]]
    # Rounding may only add a shingle, or move it forward.
    first = before <= 1 - threshold + 1e-5
    keep, before = order[first], np.maximum(before[first] - 1e-5, 0)
    size = np.clip(np.round(128 * np.log2(np.maximum(total[doc[keep]], 1))), 0, 4095)
    return doc[keep], shingle[keep] << np.uint64(24) | (before * 4096).astype(np.uint64) << np.uint64(12) | size.astype(np.uint64)


def outlines(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` texts, its weight in ``OUTLINE`` parts by the hash of the shingle."""
    with np.errstate(over="ignore"):
        return np.bincount(doc * OUTLINE + (shingle % np.uint64(OUTLINE)).astype(np.int64), weight, n * OUTLINE).astype(np.float16).reshape(n, OUTLINE)


def may_be_similar(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Whether texts of these outlines can be ``threshold`` similar: they share no more than the smaller weight of each part."""
    x, y = x.astype(np.float64), y.astype(np.float64)
    both = x.sum(1) + y.sum(1)
    # Outlines are rounded by up to 0.05 %.  Weights too large for them are infinite and rule nothing out.
    return np.isinf(both) | (np.minimum(x, y).sum(1) * 1.002 >= threshold / (1 + threshold) * both)


def similarity(a: pa.Array, b: pa.Array, weights: Weights, width: int = WIDTH) -> np.ndarray:
    """Weighted Jaccard similarity of each pair of texts; 0 where neither has a word."""
    n = len(a)
    (da, sa, ca), (db, sb, cb) = counted(a, width), counted(b, width)
    doc, shingle = np.concatenate([da, db]), np.concatenate([sa, sb])
    weight, side = np.concatenate([weights(sa, ca), weights(sb, cb)]).astype(np.float64), np.repeat([0, 1], [len(da), len(db)])
    order = np.lexsort((side, shingle, doc))
    doc, shingle, weight = doc[order], shingle[order], weight[order]
    pair = np.flatnonzero((doc[1:] == doc[:-1]) & (shingle[1:] == shingle[:-1]))
    shared = np.bincount(doc[pair], np.minimum(weight[pair], weight[pair + 1]), n)
    return shared / np.maximum(np.bincount(doc, weight, n) - shared, 1e-9)


def digest() -> Column:
    """What stands for a whole text in joins: equal for equal texts, null counting as empty."""
    text = F.coalesce("text", F.lit(""))
    return F.xxhash64(text, F.crc32(text), F.length(text))


def near_duplicates(docs: DataFrame, key: str = "doc_id", threshold: float = 0.8, draws: int = SAMPLES, bands: int = BANDS, rows: int = ROWS, width: int = WIDTH, common_share: float = COMMON_SHARE) -> DataFrame:
    """(key, digest, class_key): each row with the smallest key in its class of near duplicates.

    Texts are in one class if a chain of links joins them; a link is a similarity of at
    least ``threshold``.  Equal texts are one node of the graph, whatever their keys:
    keys may repeat or be null, and a class whose keys are all null has a null class.
    A null text counts as empty.  Empty texts, and texts without a word, are linked to
    equal texts only.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("id"), F.coalesce("text", F.lit("")).alias("text"), digest().alias("digest"))
    frequent = common_shingles(docs, min(common_share, FREQUENT_SHARE), width)
    common = frequent[1] >= common_share * (1 - 1e-12)
    weights = Weights((frequent[0][common], frequent[1][common]), common_share)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.slices(batches):
            doc, shingle, count = counted(b.column("text"), width)
            drawn, weight = [None] * b.num_rows, weights(shingle, count)
            if len(doc):
                for i, row in zip(*samples(doc, shingle, weight, draws)):
                    drawn[i] = row.astype(np.uint32).view(np.int32)
            owner, first = leading(doc, shingle, weight, frequent, threshold)
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=b.num_rows))])
            first = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(first.view(np.int64)))
            outline = pa.array([row.tobytes() for row in outlines(doc, shingle, weight, b.num_rows)], pa.binary())
            yield pa.record_batch([b.column("id"), b.column("digest"), pa.array(drawn, pa.list_(pa.int32())), first, outline], ["id", "digest", "draws", "leading", "outline"])

    kind = docs.schema["id"].dataType.simpleString()
    signed = stored(spark, docs.mapInArrow(sign, f"id {kind}, digest long, draws array<int>, leading array<long>, outline binary"), "signed")
    nodes = signed.groupBy(F.col("digest").alias("node")).agg(F.min("id").alias("id"), F.first("draws").alias("draws"), F.first("leading").alias("leading"), F.first("outline").alias("outline"))
    # Each band reads the samples in an order of its own: the first ``rows`` make its buckets, the others split crowded ones.
    order = [[int(i) for i in np.random.default_rng(band).permutation(draws)] for band in range(bands)]
    buckets = F.array(*(F.xxhash64(*(F.get("draws", F.lit(i)) for i in own[:rows])) for own in order))
    member = nodes.where("draws is not null").select("node", F.posexplode(buckets).alias("band", "bucket"))
    member = stored(spark, member.withColumn("n", F.count("*").over(Window.partitionBy("band", "bucket"))).where("n > 1"), "buckets")
    company = member.groupBy("node").agg(F.sum("n").alias("company"))
    one = company.join(nodes.select("node", F.col("id").alias("one")), "node")
    texts_of = lambda one: docs.join(one, (docs.digest == one.node) & docs.id.eqNullSafe(one.one))
    held = texts_of(one).select("node", "company", "text")
    links = _links(spark, member.drop("n"), nodes.select("node", "draws"), stored(spark, held, "texts"), [own[rows:] for own in order], weights, threshold, width)
    roots = stored(spark, nodes.select("node", "id").join(components(spark, links), "node", "left").withColumn("root", F.coalesce("root", "node")), "roots")
    pairs = stored(spark, _further_pairs(spark, nodes, roots, threshold), "further-pairs")
    if not pairs.isEmpty():
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(roots.select("node", F.col("id").alias("one")), "node")
        alike = _judged(spark, pairs.select("a", "b"), texts_of(wanted).select("node", "text"), weights, threshold, width).where("alike")
        joined = components(spark, pairs.join(alike, ["a", "b"]).select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
        roots = roots.join(joined.select(F.col("node").alias("root"), F.col("root").alias("whole")), "root", "left").select("node", "id", F.coalesce("whole", "root").alias("root"))
    named = roots.groupBy("root").agg(F.min("id").alias("class_" + key))
    classes = roots.join(named, "root").select(F.col("node").alias("digest"), "class_" + key)
    return signed.select(F.col("id").alias(key), "digest").join(classes, "digest").select(key, "digest", "class_" + key)


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one row of each class of near duplicates: that of the smallest key, and one of repeated rows."""
    found = near_duplicates(docs, key, **options)
    kept = found.groupBy("class_" + key, F.when(F.col("class_" + key).isNull(), F.col("digest"))).agg(F.min(F.when(F.col(key).eqNullSafe(F.col("class_" + key)), F.col("digest"))).alias("_digest"))
    kept = kept.select(F.col("class_" + key).alias("_key"), "_digest")
    docs = docs.withColumn("_own", digest())
    rows = docs.join(kept, (F.col("_own") == F.col("_digest")) & F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    return rows.dropDuplicates([key, "_own"]).drop("_own")


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of many texts, with node and root, as one row for each part of all shingles: a shuffle of single places takes several times the disk."""
    for b in batches:
        place = b.column("leading").flatten()
        owner = np.repeat(np.arange(b.num_rows), pc.list_value_length(b.column("leading")).fill_null(0).to_numpy(zero_copy_only=False))
        part = (place.to_numpy(zero_copy_only=False) >> 24) & (PARTS - 1)
        order, ends = np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=PARTS))])
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), column) for column in (place.take(pa.array(order)), *(b.column(c).take(pa.array(owner[order])) for c in ("node", "root")))]
        yield pa.record_batch([pa.array(np.arange(PARTS), pa.int32()), *lists], ["part", "place", "node", "root"])


def _further_pairs(spark: SparkSession, nodes: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """(a, b, root_a, root_b), a < b, of all texts in different classes that can be ``threshold`` similar by their first common shingle."""
    held = nodes.select("node", "leading").join(roots.select("node", "root"), "node").mapInArrow(_dealt, "part int, place array<long>, node array<long>, root array<long>")
    held = held.where(F.size("place") > 0).repartition("part").select("part", F.inline(F.arrays_zip("place", "node", "root")))
    # Most shingles stand in one text or one class only.
    same = Window.partitionBy("part", "shingle")
    met = held.withColumn("shingle", F.shiftrightunsigned("place", 24)).withColumns({"low": F.min("root").over(same), "high": F.max("root").over(same)}).where("low <> high").drop("part", "low", "high")
    met = stored(spark, met, "shared-shingles")
    # No two texts of a shingle's largest class need to meet, so one side leaves that class out.
    largest = met.groupBy("shingle").agg(F.mode("root").alias("largest"))
    side = lambda rows, name: rows.select(
        "shingle", F.col("node").alias(f"node_{name}"), F.col("root").alias(f"root_{name}"),
        (1 - F.shiftright("place", 12).bitwiseAND(F.lit(4095)) / 4096).alias(f"left_{name}"), F.pow(F.lit(2.0), F.col("place").bitwiseAND(F.lit(4095)) / 128).alias(f"weight_{name}"),
    )
    one, other = side(met.join(largest, "shingle").where("root <> largest"), "a"), side(met, "b")
    # Texts of similarity t share t / (1 + t) of their weights' sum, and nothing before their first common shingle.
    # Weights are rounded by up to 0.3 %, which 0.004 makes up for.
    share = threshold / (1 + threshold)
    enough = lambda x, y: F.col(f"left_{x}") >= share * (1 + F.col(f"weight_{y}") / F.col(f"weight_{x}")) - 0.004
    pairs = one.join(other, "shingle").where("root_a <> root_b").where(enough("a", "b") & enough("b", "a"))
    ordered = lambda c: (F.when(F.col("node_a") < F.col("node_b"), F.col(f"{c}_a")).otherwise(F.col(f"{c}_b")), F.when(F.col("node_a") < F.col("node_b"), F.col(f"{c}_b")).otherwise(F.col(f"{c}_a")))
    (a, b), (root_a, root_b) = ordered("node"), ordered("root")
    pairs = pairs.select(a.alias("a"), b.alias("b"), root_a.alias("root_a"), root_b.alias("root_b")).distinct()

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.float16).reshape(-1, OUTLINE) for c in "xy")
            yield batch.select(["a", "b", "root_a", "root_b"]).filter(pa.array(may_be_similar(x, y, threshold)))

    outline = lambda node, name: nodes.select(F.col("node").alias(node), F.col("outline").alias(name))
    return pairs.join(outline("a", "x"), "a").join(outline("b", "y"), "b").mapInArrow(possible, "a long, b long, root_a long, root_b long")


def _judged(spark: SparkSession, pairs: DataFrame, texts: DataFrame, weights: Weights, threshold: float, width: int) -> DataFrame:
    """(a, b, alike) for each of ``pairs``, compared on their whole texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in words.slices(batches, "x"):
            like = similarity(b.column("x"), b.column("y"), weights, width)
            yield pa.record_batch([b.column("a"), b.column("b"), pa.array(like >= threshold)], ["a", "b", "alike"])

    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node")).join(texts, "node")
    text_of = lambda side: F.max(F.when(F.col("node") == F.col(side), F.col("text")))
    both = sides.groupBy("a", "b").agg(text_of("a").alias("x"), text_of("b").alias("y"))
    return stored(spark, both.mapInArrow(compare, "a long, b long, alike boolean"), "judged")


def _links(spark: SparkSession, member: DataFrame, nodes: DataFrame, texts: DataFrame, further: list[list[int]], weights: Weights, threshold: float, width: int) -> DataFrame:
    """(a, b), a < b, of texts in a common bucket that are at least ``threshold`` similar.

    A bucket's texts are compared with its lead, the one that meets most others in
    all bands.  Those unlike their lead are regrouped by three further samples, which
    similar texts mostly share, and compared again until each is alone.  The work
    grows with the members of a bucket and not with their pairs, and a group of
    many loosely similar texts is settled in a few rounds.  Links between texts unlike their
    lead that are missed here are left to the exact search.
    """
    member = member.join(texts.select("node", "company"), "node")
    links, depth = spark.createDataFrame([], "a long, b long"), 0
    while True:
        lead = member.groupBy("band", "bucket").agg(F.max(F.struct("company", "node"))["node"].alias("lead"), F.count("*").alias("n")).where("n > 1").drop("n")
        facing = stored(spark, member.join(lead, ["band", "bucket"]).where("node <> lead").withColumns({"a": F.least("node", "lead"), "b": F.greatest("node", "lead")}), "facing")
        if facing.isEmpty():
            return links.distinct()
        judged = _judged(spark, facing.select("a", "b").distinct(), texts, weights, threshold, width)
        links = links.union(judged.where("alike").select("a", "b"))
        member = facing.join(judged.where("not alike"), ["a", "b"], "left_semi").join(nodes, "node")
        if depth + 3 <= len(further[0]):
            sample = lambda k: F.get("draws", F.get(F.array(*(F.lit(own[k]) for own in further)), F.col("band")))
            member = member.withColumn("bucket", F.xxhash64("bucket", *(sample(depth + i) for i in range(3))))
            depth += 3
        member = member.select("node", "band", "bucket", "company")
