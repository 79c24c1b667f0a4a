"""The per-sample QC sheet filled from the cohort's own reads and alignments, not from gathered reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortseq.functions import flags as FL
from cohortseq.functions.bases import gc_count, n_count, quality_at_least
from cohortseq.functions.flags import has_any, has_none
from cohortseq.operators.alignments import insert_sizes
from cohortseq.operators.coverage import depth_by_chrom, depth_histogram, median_coverage
from cohortseq.operators.qc import failed_gates, verdict
from cohortseq.operators.reads import pair_mates, trim_adapters, trim_poly_g_pairs
from cohortseq.session import stored

AUTOSOMES = [f"chr{i}" for i in range(1, 23)]


def _percent(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole * 100).otherwise(F.lit(0.0))


def _base_figures(rows: DataFrame, first_mate: Column, stage: str, *further: Column) -> DataFrame:
    """Reads in millions, GC, Q30 and length of the first mate, per sample; a null sequence adds no bases."""
    length = F.coalesce(F.length("seq"), F.lit(0))
    sums = rows.groupBy("sample_id").agg(
        F.count("*").alias("n"), F.sum(length).alias("bases"), F.sum(gc_count("seq")).alias("gc"), F.sum(F.length("seq") - n_count("seq")).alias("called"),
        F.sum(quality_at_least("qual", 30)).alias("q30"), F.avg(F.when(first_mate, length)).alias(f"{stage}_length"), *further,
    )
    return sums.withColumns({
        f"{stage}_reads_m": F.col("n") / 1e6,
        f"{stage}_gc_pct": _percent(F.col("gc"), F.col("called")),
        f"{stage}_q30_pct": _percent(F.coalesce("q30", F.lit(0)), F.col("bases")),
    }).drop("bases", "gc", "called", "q30")


def measured_qc_sheet(reads: DataFrame, alignments: DataFrame, contigs: DataFrame, intervals: DataFrame) -> DataFrame:
    """One row per sample with reads or alignments; a figure is null where its table has no row for the sample.

    Figures after cleaning and the duplicate share come from primary records.  The adapter
    share counts reads that are cut by mate overlap.
    """
    spark = alignments.sparkSession
    before = _base_figures(reads, F.col("mate") == 1, "before").withColumnRenamed("n", "before_n")
    trimmed = trim_adapters(trim_poly_g_pairs(pair_mates(reads).filter("status = 'paired'")))
    cut = trimmed.groupBy("sample_id").agg(F.sum(sum((F.col(f"{m}_adapter_trimmed") > 0).cast("long") for m in ("r1", "r2"))).alias("cut"))

    primary = alignments.filter(has_none("flag", FL.SECONDARY | FL.SUPPLEMENTARY))
    after = _base_figures(primary, has_any("flag", FL.FIRST_IN_PAIR), "after", F.count_if(has_any("flag", FL.DUPLICATE)).alias("copies"))
    mapped = alignments.groupBy("sample_id").agg(F.count_if(has_none("flag", FL.UNMAPPED | FL.QC_FAIL)).alias("mapped"))
    hist, totals = depth_histogram(alignments, contigs, intervals)
    median = median_coverage(stored(spark, hist, "depth_histogram"), totals).select("sample_id", F.col("median_cov").cast("double").alias("median_cov"))
    autosomes = depth_by_chrom(alignments, contigs).filter(F.col("chrom").isin(AUTOSOMES)).groupBy("sample_id").agg(F.median("mean_depth").alias("autosome_median_cov"))
    common = insert_sizes(alignments).groupBy("sample_id", "insert").agg(F.count("*").alias("n"))
    common = common.groupBy("sample_id").agg(F.max_by("insert", F.struct("n", -F.col("insert"))).alias("insert_size"))

    sheet = before.join(mapped, "sample_id", "full")
    for figures in (cut, after, median, autosomes, common):
        sheet = sheet.join(figures, "sample_id", "left")
    primaries = F.coalesce("n", F.lit(0))
    sheet = sheet.withColumns({
        "adapter_pct": F.when(F.col("before_n").isNotNull(), _percent(F.coalesce("cut", F.lit(0)), F.col("before_n"))),
        "mapped_reads_m": F.col("mapped") / 1e6,
        "map_pct": F.when(F.col("mapped").isNotNull(), _percent(F.col("mapped"), primaries)),
        "duplicate_pct": F.when(F.col("mapped").isNotNull(), _percent(F.coalesce("copies", F.lit(0)), primaries)),
    })
    failed = failed_gates(*(F.col(c) for c in ("map_pct", "median_cov", "insert_size", "duplicate_pct", "after_q30_pct")))
    return sheet.select(
        "sample_id", "before_reads_m", "before_gc_pct", "before_q30_pct", "before_length", "adapter_pct", "after_reads_m", "after_gc_pct", "after_q30_pct",
        "after_length", "mapped_reads_m", "map_pct", "duplicate_pct", "median_cov", "autosome_median_cov", "insert_size", verdict(failed).alias("qc_status"),
    )
