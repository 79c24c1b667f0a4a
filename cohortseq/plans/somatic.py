"""Somatic jobs: pileups, contamination, allele-fraction segments, evidence, calling and filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortseq.operators import somatic as S
from cohortseq.session import stored
from cohortseq.sources.tables import Tables


def pileup_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ref/alt/other counts of tumor and normal at common SNP sites."""
    t = Tables(spark, data_dir)
    return S.pileup_summaries(t.alignments, t.known_sites, t.intervals, t.case_sheet)


def estimate_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-sample contamination per case."""
    t = Tables(spark, data_dir)
    return S.estimate_contamination(S.pileup_summaries(t.alignments, t.known_sites, t.intervals, t.case_sheet), t.case_sheet)


def segment_allele_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumor minor-allele-fraction segments per case."""
    t = Tables(spark, data_dir)
    return S.segment_allele_fraction(S.pileup_summaries(t.alignments, t.known_sites, t.intervals, t.case_sheet), t.case_sheet)


def contamination_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination estimate and allele-fraction segment count of every case."""
    t = Tables(spark, data_dir)
    # The pileups feed both estimates, so they are written once and read back.
    pile = stored(spark, S.pileup_summaries(t.alignments, t.known_sites, t.intervals, t.case_sheet), "pileups")
    cont = S.estimate_contamination(pile, t.case_sheet)
    segs = S.segment_allele_fraction(pile, t.case_sheet).groupBy("case_id").agg(F.count(F.lit(1)).alias("n_segments"))
    return cont.join(segs, "case_id", "left").fillna(0, ["n_segments"])


def allele_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-allele evidence at every sample's candidate loci."""
    t = Tables(spark, data_dir)
    return S.allele_evidence(t.alignments, t.genome).select(
        "sample_id", "chrom", "pos", "base", "is_ref", "depth", "fwd", "rev", "median_bq", "median_mapq"
    )


def call_somatic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Somatic calls of every case before filtering."""
    t = Tables(spark, data_dir)
    return S.call_somatic(t.alignments, t.genome, t.case_sheet)


def flag_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Somatic calls with their artifact tags."""
    t = Tables(spark, data_dir)
    calls = S.call_somatic(t.alignments, t.genome, t.case_sheet)
    return S.flag_artifacts(calls, t.genome).withColumn("filter", F.array_join("filters", ";"))


def _flagged(t: Tables) -> DataFrame:
    """Calls with every tag.  Pileups (feeding two estimates) and the artifact-tagged calls are
    each written once under the checkpoint folder, so the last join starts from stored tables."""
    pile = stored(t.spark, S.pileup_summaries(t.alignments, t.known_sites, t.intervals, t.case_sheet), "pileups")
    cont = stored(t.spark, S.estimate_contamination(pile, t.case_sheet), "contamination")
    segs = stored(t.spark, S.segment_allele_fraction(pile, t.case_sheet), "af_segments")
    calls = stored(t.spark, S.flag_artifacts(S.call_somatic(t.alignments, t.genome, t.case_sheet), t.genome), "tagged_calls")
    return S.flag_contamination(calls, cont, segs, t.known_sites).withColumn("filter", F.array_join("filters", ";"))


def flag_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls with artifact, contamination and germline tags; untagged calls are PASS."""
    return _flagged(Tables(spark, data_dir))


def somatic_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-confidence somatic calls of every case: PASS after all tags, and enough reads behind them."""
    return S.well_supported(_flagged(Tables(spark, data_dir)).filter(F.col("filter") == "PASS")).select(
        "case_id", "chrom", "pos", "ref", "alt", "t_depth", "t_alt", "t_af", "n_depth", "n_alt", "tlod", "nlod", "filter"
    )
