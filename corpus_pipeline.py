"""A raw corpus turned into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run`` writes as
Parquet and reads again for the next one.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortseq.llm import near_duplicates, packing, quality, secret_scan, toxicity
from cohortseq.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.quality_scores(docs, labels).where("score >= 0.3").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likely toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.toxicity_scores(docs, labels).where("score < 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the one of the smallest doc_id."""
    return near_duplicates.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in a text by its kind in angle brackets; n_chars follows the new text."""
    return secret_scan.masked(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents' tokens out to sequences of 2048."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each is written once under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
