"""Sequencing bias job over the cohort's aligned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortseq.operators import bias
from cohortseq.sources.tables import Tables


def alignment_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample, coverage by reference GC percent and substitution rates by trinucleotide context."""
    t = Tables(spark, data_dir)
    return bias.alignment_bias(t.alignments, t.genome)
