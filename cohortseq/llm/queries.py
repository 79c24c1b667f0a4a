"""The corpus operators over a folder of tables: ``documents``, ``labels`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortseq.llm import bpe, exact_duplicates, fingerprints, licenses, near_duplicates, packing, quality, secret_scan, sharding, top_k, toxicity
from cohortseq.llm.labelled import held_out


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _listed(items: Column, parts: tuple[str, ...]) -> Column:
    """Structs as text: their fields joined by colons, the items by commas."""
    return F.array_join(F.transform(items, lambda s: F.concat_ws(":", *(s[p].cast("string") for p in parts))), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which secrets each document holds: counts of the known forms, and where every secret stands."""
    found = secret_scan.secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda kind: kind == name)).cast("long").alias(f"n_{name}") for name in ("assign", "access", "hex")]
    parts = ("kind", "start", "end")
    return found.select("doc_id", *counts, F.sha2(_listed(known, parts), 256).alias("base_sha256"), _listed(F.col("secrets"), parts).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack(_table(spark, data_dir, "documents"), packing.default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def uniform_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform shuffle of the documents into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    shards = sharding.shuffled_shards(rows, 8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the smallest doc_id of its class of near duplicates."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents")).select("doc_id", F.col("class_doc_id").alias("class_id"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which license notices each document holds, where they stand, and the least share of a template's words that was found."""
    found = licenses.licenses(_table(spark, data_dir, "documents").select("doc_id", "text"))
    names = F.array_join(F.array_sort(F.array_distinct(F.transform("licenses", lambda s: s["license"]))), ",")
    least = F.array_min(F.transform("licenses", lambda s: s["coverage"]))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), names.alias("licenses"), _listed(F.col("licenses"), ("license", "start", "end")).alias("spans"), least.alias("coverage"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's ids under a lower-case BPE vocabulary, and digest of the text they decode to."""
    encoded = bpe.encoded(_table(spark, data_dir, "documents"), packing.default_tokenizer("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows of the greatest inner product with each twentieth vector."""
    return top_k.greatest_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0).select("query_id", "rank", "vec_id", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, with their likeness to it and to another document."""
    return fingerprints.edit_likeness(_table(spark, data_dir, "documents"))


def _judged(scores: DataFrame, limit: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, with disguised words restored first."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _judged(toxicity.toxicity_scores(docs, _table(spark, data_dir, "labels")), 0.5)


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _judged(quality.quality_scores(docs, _table(spark, data_dir, "labels")), 0.3)


def exact_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all with the same text, letter case aside."""
    return exact_duplicates.duplicate_groups(_table(spark, data_dir, "documents"))
