"""Fingerprints of texts by one-permutation MinHash, in DataFrame functions only.

Each five-word shingle is hashed once.  The hash's leading bits choose one of 128
bins, which keeps its least hash; an empty bin borrows from the first occupied one in
a random order of its own (optimal densification).  Four low-order bits of each bin
are stored, and the matches that four bits give by chance are taken out of the
likeness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS, SHIFT, WIDTH = 128, 57, 5


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``name``: the fingerprint of column ``text``, 128 hexadecimal digits.

    Words end at white space and are compared in lower case.  A text with fewer than
    five words has one shingle of all of them, and an empty one an empty shingle, so
    every text has a fingerprint and equal texts have equal ones.  Null gives null.
    """
    tokens, hashes, bins, held = (f"_{name}_{part}" for part in ("words", "hashes", "bins", "held"))
    df = df.withColumn(tokens, F.split(F.lower(text), r"\s+"))
    shingles = F.transform(F.sequence(F.lit(0), F.size(tokens) - WIDTH), lambda i: F.xxhash64(*(F.get(tokens, i + j) for j in range(WIDTH))))
    shingles = F.when(F.size(tokens) < WIDTH, F.array(F.xxhash64(tokens))).otherwise(shingles)
    # Sorted with the least possible value of each bin, a bin's least hash comes right after its mark; another mark means an empty bin.
    marks = F.array(*(F.lit(b << SHIFT) for b in range(-BINS // 2, BINS // 2)))
    is_mark = lambda x: x.bitwiseAND(F.lit((1 << SHIFT) - 1)) == 0
    df = df.withColumn(hashes, F.sort_array(F.concat(shingles, marks)))
    after = F.transform(hashes, lambda x, i: F.when(is_mark(x), F.coalesce(F.get(hashes, i + 1), x)))
    df = df.withColumn(bins, F.filter(after, lambda x: x.isNotNull()))
    df = df.withColumn(held, F.filter(bins, lambda x: ~is_mark(x)))
    # The bin whose turn comes first lends its value; only the digit that is stored goes along with the turn.
    turn = lambda b, x: F.xxhash64(b, F.shiftright(x, SHIFT)).bitwiseAND(F.lit(-16)).bitwiseOR(x.bitwiseAND(F.lit(15)))
    borrowed = lambda b: F.array_min(F.transform(held, lambda x: turn(b, x)))
    # Asking for the size first also keeps the optimiser from filtering anew for every empty bin.
    value = F.when(F.size(held) == BINS, F.col(bins)).otherwise(F.transform(bins, lambda x, b: F.when(is_mark(x), borrowed(b)).otherwise(x)))
    digit = lambda v: F.substr(F.lit("0123456789abcdef"), (v.bitwiseAND(F.lit(15)) + 1).cast("int"), F.lit(1))
    return df.withColumn(name, F.array_join(F.transform(value, digit), "")).drop(tokens, hashes, bins, held)


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles, from 0 to 1: matching digits beyond the sixteenth that match by chance."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substr(a, i, F.lit(1)) == F.substr(b, i, F.lit(1)))) / BINS
    return F.greatest(F.lit(0.0), (same - 1 / 16) / (1 - 1 / 16))


def with_next(df: DataFrame, key: str, buckets: int) -> tuple[DataFrame, DataFrame, Window]:
    """(``df`` with ``bucket``, first row of each bucket's successor, window in a bucket) in descending order of ``key``.

    Buckets are ranges between quantiles of the key, so that no task orders more than
    one of them.  Null keys come last, in a bucket of their own.  The successor of the
    last bucket is the first one.
    """
    side = max(1, int(buckets**0.5))
    splits = df.agg(F.percentile_approx(key, [i / side**2 for i in range(1, side**2)] or [0.5], 20 * side**2)).first()[0] or []
    splits = sorted(set(splits), reverse=True)
    # Two short searches instead of a long one: first among every ``side``-th split, then among those in between.
    parts = [splits[i : i + side] for i in range(0, len(splits), side)] or [[]]
    above = lambda given: F.size(F.filter(given, lambda s: s > F.col(key)))
    kind = df.schema[key].dataType.simpleString()
    coarse = above(F.array(*(F.lit(p[-1]) for p in parts if p)).cast(f"array<{kind}>"))
    fine = above(F.coalesce(F.get(F.array(*(F.array(*map(F.lit, p)).cast(f"array<{kind}>") for p in parts)), coarse), F.array().cast(f"array<{kind}>")))
    df = df.withColumn("bucket", F.when(F.col(key).isNull(), (len(parts) + 1) * side).otherwise(coarse * side + fine))
    first = df.groupBy("bucket").agg(F.max(F.struct(key, "text"))["text"].alias("text"))
    order = Window.orderBy("bucket")
    wrapped = F.coalesce(F.lead("text").over(order), F.first("text").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return df, first.select("bucket", wrapped.alias("following")), Window.partitionBy("bucket").orderBy(F.desc_nulls_last(key), F.desc("text"))


def edit_likeness(docs: DataFrame, key: str = "doc_id", buckets: int | None = None) -> DataFrame:
    """How well fingerprints tell an edited text from another one, for every document.

    The last third of a text is replaced by the beginning of the next document's, in
    descending order of ``key``, which should be unique; the last one is followed by the
    first.  Returns the key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  Null texts count as empty.
    """
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs, following, order = with_next(docs.select(key, F.coalesce("text", F.lit("")).alias("text")), key, buckets)
    following = with_fingerprint(following, "following", "following_fingerprint")
    rows = docs.withColumn("next", F.lead("text").over(order)).join(following, "bucket")
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("cut", F.floor(F.col("n_chars") / 3).cast("int"))
    kept = F.left("text", (F.col("n_chars") - F.col("cut")).cast("int"))
    rows = rows.withColumn("edited", F.concat(kept, F.left(F.coalesce("next", "following"), F.col("cut")))).drop("next", "following")
    rows = with_fingerprint(with_fingerprint(rows, "text", "fingerprint"), "edited", "edited_fingerprint")
    rows = rows.select(key, "bucket", F.col("text"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "following_fingerprint")
    rows = rows.withColumn("next_fingerprint", F.coalesce(F.lead("fingerprint").over(order), "following_fingerprint"))
    near = [likeness("fingerprint", other).alias(name) for other, name in (("edited_fingerprint", "near_edited"), ("next_fingerprint", "near_next"))]
    return rows.select(key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", *near)
