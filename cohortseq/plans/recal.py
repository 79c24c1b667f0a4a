"""Base-quality recalibration jobs over the cohort's aligned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortseq.operators import recalibration
from cohortseq.sources.tables import Tables


def build_recal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error table by read group, reported quality, cycle and context, known sites left out."""
    t = Tables(spark, data_dir)
    return recalibration.recal_table(t.alignments, t.genome, t.known_sites)


def apply_recal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every aligned record with its base qualities rewritten from the error table."""
    t = Tables(spark, data_dir)
    table = recalibration.recal_table(t.alignments, t.genome, t.known_sites)
    return recalibration.apply_recal(t.alignments, table)
