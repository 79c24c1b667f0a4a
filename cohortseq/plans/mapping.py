"""Read placement job: raw read pairs onto the reference build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortseq.operators import mapping
from cohortseq.sources.tables import Tables


def map_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every read of every sample placed by seed voting, with mapping quality and mate fields."""
    t = Tables(spark, data_dir)
    return mapping.map_reads(t.reads, t.genome, t.contigs)
