"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
SAMPLE = 20_000


def held_out(key: Column) -> Column:
    """Whether a document's label is kept for measuring: a fifth of all keys, by checksum."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = SAMPLE) -> DataFrame:
    """(text, label) of at most ``limit`` documents that have a label and aren't held out, label 1 first, in one partition.

    The sample's keys are drawn from the labels by hash, so the broadcast table has
    ``limit`` rows at most and the documents are read once, without a shuffle.
    """
    known = labels.where(~held_out(F.col("doc_id")) & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    drawn = known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label").repartition(1).sortWithinPartitions(F.desc("label"))
