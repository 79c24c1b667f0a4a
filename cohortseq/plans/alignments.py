"""Alignment processing jobs over the cohort's aligned records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortseq.operators import alignments as A
from cohortseq.session import scratch_path
from cohortseq.sources.tables import Tables

# Reference SQL for genome_composition: per contig of the dictionary, tile
# lengths, tiling continuity, N and soft-masked bases and the GC share.
GENOME_COMPOSITION_SQL = """
WITH t AS (
    SELECT chrom, start, "end", seq,
           lag("end") OVER (PARTITION BY chrom ORDER BY start) AS prev_end,
           row_number() OVER (PARTITION BY chrom ORDER BY start) AS rn
    FROM genome
),
per AS (
    SELECT chrom,
           sum("end" - start) AS length_tiles,
           bool_and(CASE WHEN rn = 1 THEN start = 0 ELSE start = prev_end END AND length(seq) = "end" - start) AS joined,
           max("end") AS last_end,
           sum(length(seq) - length(regexp_replace(seq, '[Nn]', '', 'g'))) AS n_bases_n,
           sum(length(seq) - length(regexp_replace(seq, '[acgt]', '', 'g'))) AS masked,
           sum(length(seq) - length(regexp_replace(seq, '[GCgc]', '', 'g'))) AS gc,
           sum(length(regexp_replace(seq, '[Nn]', '', 'g'))) AS called
    FROM t
    GROUP BY chrom
)
SELECT c.chrom,
       coalesce(p.length_tiles, 0) AS length_tiles,
       coalesce(p.joined AND p.last_end = c.length, false) AS tiles_ok,
       coalesce(p.n_bases_n, 0) AS n_bases_n,
       coalesce(p.masked, 0) AS masked,
       CASE WHEN p.called > 0 THEN p.gc * 100.0 / p.called END AS gc_pct
FROM contigs c LEFT JOIN per p USING (chrom)
"""

# Reference SQL for alignment_yield: primary, not QC-fail records with bases;
# aligned bases are the M, = and X lengths of mapped records.
ALIGNMENT_YIELD_SQL = r"""
SELECT sample_id,
       count(*) AS n_reads,
       sum(length(seq)) AS n_bases,
       sum(length(regexp_replace(qual, '[!-4]', '', 'g'))) AS q20_bases,
       sum(length(regexp_replace(qual, '[!->]', '', 'g'))) AS q30_bases,
       count_if((flag & 4) = 0) AS aligned_reads,
       coalesce(sum(CASE WHEN (flag & 4) = 0 THEN
           list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[M=X]', 1), lambda x: CAST(x AS BIGINT))) END), 0)
           AS aligned_bases
FROM alignments
WHERE (flag & 2816) = 0 AND seq IS NOT NULL
GROUP BY sample_id
"""

# Reference SQL for flag_stats: flag classes per sample, split by the QC-fail
# bit, with both halves present for every sample.
FLAG_STATS_SQL = """
WITH halves AS (
    SELECT DISTINCT sample_id, q.qc_fail FROM alignments, (VALUES (false), (true)) q(qc_fail)
),
classed AS (
    SELECT sample_id, (flag & 512) <> 0 AS qc_fail, flag, chrom, mate_chrom,
           (flag & 2304) = 0 AS prim
    FROM alignments
),
counted AS (
    SELECT sample_id, qc_fail,
           count(*) AS total,
           count_if(prim) AS n_primary,
           count_if((flag & 256) <> 0) AS secondary,
           count_if((flag & 2048) <> 0) AS supplementary,
           count_if((flag & 1024) <> 0) AS duplicates,
           count_if((flag & 4) = 0) AS mapped,
           count_if(prim AND (flag & 1) <> 0) AS paired,
           count_if(prim AND (flag & 1) <> 0 AND (flag & 2) <> 0 AND (flag & 4) = 0) AS proper,
           count_if(prim AND (flag & 1) <> 0 AND (flag & 4) = 0 AND (flag & 8) <> 0) AS singletons,
           count_if(prim AND (flag & 1) <> 0 AND (flag & 4) = 0 AND (flag & 8) = 0
                    AND mate_chrom <> '=' AND mate_chrom <> chrom) AS mate_other_contig
    FROM classed
    GROUP BY sample_id, qc_fail
)
SELECT h.sample_id, h.qc_fail,
       coalesce(total, 0) AS total, coalesce(n_primary, 0) AS n_primary, coalesce(secondary, 0) AS secondary,
       coalesce(supplementary, 0) AS supplementary, coalesce(duplicates, 0) AS duplicates,
       coalesce(mapped, 0) AS mapped, coalesce(paired, 0) AS paired, coalesce(proper, 0) AS proper,
       coalesce(singletons, 0) AS singletons, coalesce(mate_other_contig, 0) AS mate_other_contig
FROM halves h LEFT JOIN counted c ON c.sample_id = h.sample_id AND c.qc_fail = h.qc_fail
"""

# Reference SQL for insert_size_metrics: one template length per properly
# placed pair, read through its first mate.
INSERT_SIZE_METRICS_SQL = """
SELECT sample_id, count(*) AS n_pairs, median(abs(tlen)) AS median_insert, avg(abs(tlen)) AS mean_insert,
       stddev_samp(abs(tlen)) AS sd_insert, min(abs(tlen)) AS min_insert, max(abs(tlen)) AS max_insert
FROM alignments
WHERE (flag & 1) <> 0 AND (flag & 64) <> 0 AND (flag & 3852) = 0
  AND (mate_chrom = '=' OR mate_chrom = chrom) AND tlen <> 0
GROUP BY sample_id
"""

# Reference SQL for restrict_to_intervals: mapped records whose reference span
# shares a base with an exome target, each kept once.
RESTRICT_TO_INTERVALS_SQL = r"""
WITH recs AS (
    SELECT *, pos - 1 AS s,
           pos - 1 + list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))) AS e
    FROM alignments
    WHERE cigar IS NOT NULL AND (flag & 4) = 0
)
SELECT sample_id, read_name, flag, chrom, pos, cigar
FROM recs r
WHERE EXISTS (
    SELECT 1 FROM intervals t
    WHERE t.interval_set = 'exome_targets' AND t.chrom = r.chrom AND t.start < r.e AND r.s < t."end"
)
"""

# Reference SQL for mask_known_sites: every position covered by a site's
# reference allele, with the number of distinct sources masking it.
MASK_KNOWN_SITES_SQL = """
SELECT chrom, pos + i AS pos, CAST(count(DISTINCT source) AS INTEGER) AS n_sources
FROM known_sites, range(0, length(ref)) r(i)
GROUP BY chrom, pos + i
"""


def scan_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records with 0-based spans and decoded flag fields."""
    return A.scan_alignments(Tables(spark, data_dir).alignments)


def tag_read_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read-group fields per sample and read group."""
    return A.tag_read_groups(Tables(spark, data_dir).alignments)


def sort_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate order and ordinal of every record within its sample."""
    t = Tables(spark, data_dir)
    return A.sort_alignments(t.alignments, t.contigs).select("sample_id", "ordinal", "read_name", "flag", "chrom", "pos")


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate verdict per primary record."""
    return A.duplicate_report(Tables(spark, data_dir).alignments)


def restrict_to_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records overlapping an exome target, each once."""
    t = Tables(spark, data_dir)
    return A.restrict_to_intervals(t.alignments, t.intervals).select("sample_id", "read_name", "flag", "chrom", "pos", "cigar")


def mask_known_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions left out of error counting."""
    return A.mask_known_sites(Tables(spark, data_dir).known_sites)


def flag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag-class counts per sample and QC-fail bit."""
    return A.flag_stats(Tables(spark, data_dir).alignments)


def insert_size_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template-length distribution per sample."""
    return A.insert_size_metrics(Tables(spark, data_dir).alignments)


def alignment_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned reads and bases and Q20/Q30 yield per sample."""
    return A.alignment_yield(Tables(spark, data_dir).alignments)


def genome_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tile checks and base composition per contig."""
    t = Tables(spark, data_dir)
    return A.genome_composition(t.genome, t.contigs)


def alignment_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the region-searchable archive and return what it holds per sample and contig.

    Without ``out_dir`` the archive goes to a new folder under the shared checkpoint folder.
    """
    out_dir = out_dir or scratch_path(spark, "alignment-archive")
    A.write_alignment_archive(Tables(spark, data_dir).alignments, out_dir)
    return A.archive_summary(A.read_alignment_archive(spark, out_dir))
