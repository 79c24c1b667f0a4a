"""Exact duplicates by a digest index that lasts between deliveries, in DataFrame functions only.

The index is a Parquet table in a folder of its own, with one row per distinct text,
bucketed and sorted by the text's digest.  A delivery is first reduced to one row per
digest; an anti-join against the index then leaves the texts that are new, and these are
appended.  Both sides of the join are laid out by bucket, so the index is never shuffled,
however large it grows.
"""

from __future__ import annotations

import string
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortseq.session import scratch_path, stored

#: Groups with more than this share of all rows are joined by broadcast; there can't be more than 1 / SHARE of them.
SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with A to Z in lower case, as hexadecimal digits; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase), 256)


class DigestIndex:
    """The texts seen so far, in ``folder``; a folder without an index gets an empty one.

    ``buckets`` counts only for a new index; an old one keeps its own number.  Choose it
    so that a bucket's digests fit a task once the corpus is complete.  Unless given, it
    is the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        self.spark = spark
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digests_{uuid.uuid4().hex}"
        try:
            buckets = spark.read.schema("buckets long").parquet(f"{folder}/layout").first().buckets
        except AnalysisException:
            spark.range(1).select(F.lit(buckets).cast("long").alias("buckets")).write.parquet(f"{folder}/layout")
        self.buckets = buckets
        location = f"{folder}/digests".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT, keep_row BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        """(digest, keep_id, keep_row) of every text seen."""
        return self.spark.table(self.table)

    def add(self, rows: DataFrame) -> None:
        """Take in a delivery of (digest, id, row); of new texts, the row of the greatest id stays, then of the greatest row.

        A delivery that is repeated, as after a failure, adds nothing.
        """
        best = rows.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("best")).repartition(self.buckets, "digest")
        new = best.join(self.entries().hint("merge"), "digest", "left_anti")
        new = new.select("digest", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"))
        new.write.bucketBy(self.buckets, "digest").sortBy("digest").mode("append").saveAsTable(self.table)


def duplicate_groups(docs: DataFrame, index: DigestIndex | None = None, key: str = "doc_id", text: str = "text", deliveries: int = 2) -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal if they are identical after lower-casing A to Z.  Rows are taken in by
    ranges of ``key``, a whole number, from the greatest down, so of equal texts the row of
    the greatest key stays; among repeated rows of that key exactly one does.  A null key
    comes last.  With an ``index`` that already holds texts, their copies in ``docs`` are
    dropped in favour of the row that came first.  group_size counts rows of ``docs``.
    """
    spark = docs.sparkSession
    index = index or DigestIndex(spark, scratch_path(spark, "digest-index"))
    rows = docs.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("digest"), F.monotonically_increasing_id().alias("row"))
    rows = stored(spark, rows, "digests")
    # Rows of an earlier delivery must not pass for this one's: their numbers are told apart by the run.
    run = F.lit(uuid.uuid4().int >> 66).cast("long")
    rows = rows.withColumn("row", F.xxhash64(run, "row"))

    cuts = rows.agg(F.percentile_approx("id", [i / deliveries for i in range(1, deliveries)] or [0.5], 1000)).first()[0] or []
    cuts = sorted(set(cuts), reverse=True)
    for above, below in zip([None, *cuts], [*cuts, None]):
        part = F.lit(True) if above is None else F.coalesce(F.col("id") <= above, F.lit(True))
        index.add(rows.where(part & (F.lit(True) if below is None else F.col("id") > below)))

    sizes = rows.groupBy("digest").agg(F.count("*").alias("group_size")).repartition(index.buckets, "digest")
    groups = stored(spark, sizes.join(index.entries().hint("merge"), "digest"), "groups")
    # A digest that many rows share would make one task of a shuffled join; such groups are few by count, so they are broadcast.
    common = F.col("group_size") > F.lit(SHARE) * rows.count()
    marked = rows.join(F.broadcast(groups.where(common)), "digest", "left")
    rest = marked.where("group_size IS NULL").select(rows.columns).join(groups.where(~common), "digest")
    found = marked.where("group_size IS NOT NULL").unionByName(rest)
    return found.select(F.col("id").alias(key), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))
