"""Copy-number and tumor-fraction jobs over the cohort's alignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortseq.operators import copy_number as CN
from cohortseq.operators.manifest import sample_intake
from cohortseq.operators.recurrent_changes import recurrent_copy_changes as recurring, tumor_samples
from cohortseq.session import stored
from cohortseq.sources.tables import Tables
from cohortseq.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small

# Reference SQL for bin_read_counts: 1 Mb bins of chr1..chr22 and chrX for every
# sample with alignments; counted records have mapq >= 20 and none of flag bits
# 0x4, 0x100, 0x200, 0x400, 0x800 (3844).
BIN_READ_COUNTS_SQL = """
WITH counted AS (
    SELECT 'chr' || i AS chrom FROM range(1, 23) t(i) UNION ALL SELECT 'chrX'
),
samples AS (SELECT DISTINCT sample_id FROM alignments),
bins AS (
    SELECT c.chrom, k * 1000000 AS start, least((k + 1) * 1000000, c.length) AS "end"
    FROM contigs c, range(0, CAST(ceil(c.length / 1000000.0) AS BIGINT)) r(k)
    WHERE c.chrom IN (SELECT chrom FROM counted) AND c.length > 0
),
counts AS (
    SELECT sample_id, chrom, CAST(floor((pos - 1) / 1000000) AS BIGINT) * 1000000 AS start, count(*) AS n
    FROM alignments
    WHERE mapq >= 20 AND (flag & 3844) = 0 AND chrom IN (SELECT chrom FROM counted)
    GROUP BY ALL
)
SELECT s.sample_id, b.chrom, b.start, b."end", coalesce(n, 0) AS n_reads
FROM samples s CROSS JOIN bins b
LEFT JOIN counts c ON c.sample_id = s.sample_id AND c.chrom = b.chrom AND c.start = b.start
"""

# Reference SQL for annotate_bins: each count bin with the build's GC and
# mappability values at the same chrom and start.
ANNOTATE_BINS_SQL = "WITH bin_counts AS (" + BIN_READ_COUNTS_SQL + """)
SELECT b.sample_id, b.chrom, b.start, b."end", b.n_reads,
       (SELECT max(value) FROM tracks t WHERE t.track = 'gc' AND t.chrom = b.chrom AND t.start = b.start) AS gc,
       (SELECT max(value) FROM tracks t WHERE t.track = 'map' AND t.chrom = b.chrom AND t.start = b.start) AS mappability
FROM bin_counts b
"""

# Reference SQL for mask_bins: autosomal annotated bins with both values,
# mappability at least 0.9 and no base shared with a centromere.
MASK_BINS_SQL = "WITH annotated AS (" + ANNOTATE_BINS_SQL + """)
SELECT a.* FROM annotated a
WHERE a.chrom IN (SELECT 'chr' || i FROM range(1, 23) t(i))
  AND a.gc IS NOT NULL AND a.mappability IS NOT NULL AND a.mappability >= 0.9
  AND NOT EXISTS (
      SELECT 1 FROM intervals c
      WHERE c.interval_set = 'centromeres' AND c.chrom = a.chrom AND c.start < a."end" AND a.start < c."end"
  )
"""

# Reference SQL for correct_bin_bias: counts over the median of their GC
# stratum, then over the median of their mappability stratum, then log2 of the
# ratio to the sample median; zero denominators give null.
CORRECT_BIN_BIAS_SQL = "WITH masked AS (" + MASK_BINS_SQL + """),
strata AS (SELECT *, floor(gc * 100) AS gs, floor(mappability * 50) AS ms FROM masked),
step1 AS (
    SELECT *, CASE WHEN med1 <> 0 THEN n_reads / med1 END AS r1
    FROM (SELECT *, median(n_reads) OVER (PARTITION BY sample_id, gs) AS med1 FROM strata)
),
step2 AS (
    SELECT *, CASE WHEN med2 <> 0 THEN r1 / med2 END AS r2
    FROM (SELECT *, median(r1) OVER (PARTITION BY sample_id, ms) AS med2 FROM step1)
),
step3 AS (SELECT *, median(r2) OVER (PARTITION BY sample_id) AS med3 FROM step2)
SELECT sample_id, chrom, start, "end", CASE WHEN med3 <> 0 AND r2 <> 0 THEN log2(r2 / med3) END AS log2_ratio
FROM step3
"""


def bin_read_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads per 1 Mb bin per sample."""
    t = Tables(spark, data_dir)
    return CN.bin_read_counts(t.alignments, t.contigs)


def annotate_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins with the build's GC and mappability."""
    t = Tables(spark, data_dir)
    return CN.annotate_bins(CN.bin_read_counts(t.alignments, t.contigs), t.tracks)


def _masked(t: Tables, alignments: DataFrame | None = None) -> DataFrame:
    a = t.alignments if alignments is None else alignments
    return CN.mask_bins(CN.annotate_bins(CN.bin_read_counts(a, t.contigs), t.tracks), t.intervals)


def mask_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autosomal, mappable, non-centromeric bins fit for modelling."""
    return _masked(Tables(spark, data_dir))


def correct_bin_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """GC- and mappability-corrected log2 copy ratios."""
    corrected = CN.correct_bin_bias(_masked(Tables(spark, data_dir)))
    return corrected.select("sample_id", "chrom", "start", "end", "log2_ratio")


def recurrent_copy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bins that more tumors gain or lose than chance explains."""
    t = Tables(spark, data_dir)
    tumors = broadcast_if_small(tumor_samples(t.case_sheet), MAX_BROADCAST_ROWS)
    return recurring(CN.correct_bin_bias(_masked(t, t.alignments.join(tumors, "sample_id", "left_semi"))))


def score_copy_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log likelihood of each bin under each copy state at the default settings."""
    return CN.score_copy_states(CN.correct_bin_bias(_masked(Tables(spark, data_dir))))


def _fits(t: Tables, alignments: DataFrame | None = None) -> DataFrame:
    return CN.fit_copy_number(CN.correct_bin_bias(_masked(t, alignments)), t.contigs)


def fit_copy_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameters of every (sample, starting normal share) fit."""
    return CN.fit_parameters(_fits(Tables(spark, data_dir)))


def tumor_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sample's chosen fit: tumor fraction, ploidy and subclone share."""
    return CN.tumor_fraction(CN.fit_parameters(_fits(Tables(spark, data_dir))))


def copy_number_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of one copy state in each sample's chosen fit."""
    # The fits choose among themselves and give the segments, so they are run once and written.
    cn_bins = stored(spark, _fits(Tables(spark, data_dir)), "copy-number-fits")
    chosen = CN.tumor_fraction(CN.fit_parameters(cn_bins))
    return CN.copy_number_segments(cn_bins, chosen)


def copy_number_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumor fraction of every manifest sample that has an alignment file and aligned records."""
    t = Tables(spark, data_dir)
    with_files = sample_intake(t.sample_sheet, t.file_listing).filter(F.col("alignment").isNotNull()).select("sample_id")
    alignments = t.alignments.join(broadcast_if_small(with_files, MAX_BROADCAST_ROWS), "sample_id", "left_semi")
    return CN.tumor_fraction(CN.fit_parameters(_fits(t, alignments)))
