"""Depth and coverage jobs over the cohort's alignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortseq.operators import coverage as C
from cohortseq.operators.intervals import merge_intervals as _merge
from cohortseq.sources.tables import Tables

# Reference SQL for merge_intervals: a new island starts where a range begins
# after every earlier range of its set and contig has ended.
MERGE_INTERVALS_SQL = """
WITH ordered AS (
    SELECT interval_set, chrom, start, "end",
           max("end") OVER (PARTITION BY interval_set, chrom ORDER BY start, "end"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM intervals
),
flagged AS (
    SELECT *, CASE WHEN reach IS NULL OR start > reach THEN 1 ELSE 0 END AS opens FROM ordered
),
islands AS (
    SELECT *, sum(opens) OVER (PARTITION BY interval_set, chrom ORDER BY start, "end", opens DESC
                               ROWS UNBOUNDED PRECEDING) AS island
    FROM flagged
)
SELECT interval_set, chrom, min(start) AS start, max("end") AS "end", count(*) AS n_merged
FROM islands
GROUP BY interval_set, chrom, island
"""

# Reference SQL for depth_by_chrom: covered bases per contig from whole
# reference spans (M, D, N, = and X lengths) clipped to the contig, over its length.
DEPTH_BY_CHROM_SQL = r"""
WITH spans AS (
    SELECT sample_id, chrom, pos - 1 AS start,
           pos - 1 + list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[MDN=X]', 1), lambda x: CAST(x AS BIGINT))) AS "end"
    FROM alignments
    WHERE (flag & 1796) = 0 AND cigar IS NOT NULL
),
clipped AS (
    SELECT s.sample_id, s.chrom, greatest(s.start, 0) AS start, least(s."end", c.length) AS "end"
    FROM spans s JOIN contigs c USING (chrom)
),
samples AS (SELECT DISTINCT sample_id FROM clipped WHERE "end" > start),
covered AS (
    SELECT sample_id, chrom, sum("end" - start) AS bases FROM clipped WHERE "end" > start GROUP BY ALL
)
SELECT s.sample_id, c.chrom, coalesce(v.bases, 0) * 1.0 / c.length AS mean_depth
FROM samples s CROSS JOIN contigs c
LEFT JOIN covered v ON v.sample_id = s.sample_id AND v.chrom = c.chrom
"""

# Per-base depth written out base by base, shared by the coverage reference SQL
# below (fine for small test tables only; the jobs themselves never expand bases).
_BASE_DEPTH_SQL = r"""
spans AS (
    SELECT a.sample_id, a.chrom, greatest(a.pos - 1, 0) AS start,
           CAST(least(a.pos - 1 + list_sum(list_transform(regexp_extract_all(a.cigar, '(\d+)[MDN=X]', 1),
                                                          lambda x: CAST(x AS BIGINT))), c.length) AS BIGINT) AS "end"
    FROM alignments a JOIN contigs c USING (chrom)
    WHERE (a.flag & 1796) = 0 AND a.cigar IS NOT NULL
),
samples AS (SELECT DISTINCT sample_id FROM spans WHERE "end" > start),
depth AS (
    SELECT sample_id, chrom, p, count(*) AS d FROM spans, range(start, "end") r(p) WHERE "end" > start GROUP BY ALL
)
"""

# Reference SQL for depth_by_target: covered bases inside each distinct exome
# target over its length, for exome samples, uncovered targets as zero.
DEPTH_BY_TARGET_SQL = "WITH " + _BASE_DEPTH_SQL + """,
targets AS (SELECT DISTINCT chrom, start, "end" FROM intervals WHERE interval_set = 'exome_targets'),
wes AS (SELECT sample_id FROM samples WHERE sample_id LIKE '%WES%' AND sample_id NOT LIKE '%WGS%'),
inside AS (
    SELECT d.sample_id, t.chrom, t.start, t."end", sum(d.d) AS bases
    FROM depth d JOIN targets t ON d.chrom = t.chrom AND d.p >= t.start AND d.p < t."end"
    GROUP BY ALL
)
SELECT w.sample_id, t.chrom, t.start, t."end", coalesce(i.bases, 0) * 1.0 / (t."end" - t.start) AS mean_depth
FROM wes w CROSS JOIN targets t
LEFT JOIN inside i ON i.sample_id = w.sample_id AND i.chrom = t.chrom AND i.start = t.start AND i."end" = t."end"
"""

# Reference SQL for target_coverage_summary: per exome sample, the
# length-weighted mean target depth and the share of targets at 10x, 20x, 50x.
TARGET_COVERAGE_SUMMARY_SQL = "WITH per_target AS (" + DEPTH_BY_TARGET_SQL + """)
SELECT sample_id, count(*) AS n_targets,
       sum(mean_depth * ("end" - start)) / sum("end" - start) AS mean_target_cov,
       100.0 * count_if(mean_depth >= 10) / count(*) AS pct_10x,
       100.0 * count_if(mean_depth >= 20) / count(*) AS pct_20x,
       100.0 * count_if(mean_depth >= 50) / count(*) AS pct_50x,
       count_if(mean_depth = 0) AS zero_targets
FROM per_target GROUP BY sample_id
"""

# Reference SQL for depth_distribution: share of the assay region's bases at
# or above each depth (all contig bases for genomes, merged targets for exomes).
DEPTH_DISTRIBUTION_SQL = "WITH " + _BASE_DEPTH_SQL + """,
target_bases AS (
    SELECT DISTINCT chrom, p FROM intervals, range(start, "end") r(p) WHERE interval_set = 'exome_targets'
),
region AS (
    SELECT s.sample_id, c.chrom, r.p FROM samples s, contigs c, range(0, c.length) r(p) WHERE s.sample_id LIKE '%WGS%'
    UNION ALL
    SELECT s.sample_id, t.chrom, t.p FROM samples s, target_bases t
    WHERE s.sample_id NOT LIKE '%WGS%' AND s.sample_id LIKE '%WES%'
),
region_depth AS (
    SELECT r.sample_id, coalesce(d.d, 0) AS d
    FROM region r LEFT JOIN depth d ON d.sample_id = r.sample_id AND d.chrom = r.chrom AND d.p = r.p
),
sizes AS (SELECT sample_id, count(*) AS n, max(d) AS top FROM region_depth GROUP BY sample_id),
levels AS (SELECT sample_id, CAST(k AS INTEGER) AS depth FROM sizes, range(0, top + 1) r(k))
SELECT l.sample_id, l.depth,
       (SELECT count(*) FROM region_depth x WHERE x.sample_id = l.sample_id AND x.d >= l.depth) * 1.0 / s.n AS share
FROM levels l JOIN sizes s USING (sample_id)
"""

# Reference SQL for depth_by_window: covered bases per 1,000-base window of
# every contig for genome samples, over the window's length.
DEPTH_BY_WINDOW_SQL = "WITH " + _BASE_DEPTH_SQL + """,
windows AS (
    SELECT c.chrom, k * 1000 AS start, least((k + 1) * 1000, c.length) AS "end"
    FROM contigs c, range(0, CAST(ceil(c.length / 1000.0) AS BIGINT)) r(k)
),
wgs AS (SELECT sample_id FROM samples WHERE sample_id LIKE '%WGS%'),
inside AS (
    SELECT sample_id, chrom, CAST(floor(p / 1000) AS BIGINT) * 1000 AS start, sum(d) AS bases FROM depth GROUP BY ALL
)
SELECT w.sample_id, x.chrom, x.start, x."end", coalesce(i.bases, 0) * 1.0 / (x."end" - x.start) AS mean_depth
FROM wgs w CROSS JOIN windows x
LEFT JOIN inside i ON i.sample_id = w.sample_id AND i.chrom = x.chrom AND i.start = x.start
"""

# Reference SQL for depth_runs: per-base depth over every contig base, then
# maximal runs of equal depth (gaps and islands).
DEPTH_RUNS_SQL = "WITH " + _BASE_DEPTH_SQL + """,
all_bases AS (
    SELECT s.sample_id, c.chrom, r.p, coalesce(d.d, 0) AS d
    FROM samples s CROSS JOIN contigs c, range(0, c.length) r(p)
    LEFT JOIN depth d ON d.sample_id = s.sample_id AND d.chrom = c.chrom AND d.p = r.p
),
marked AS (
    SELECT *, CASE WHEN lag(d) OVER (PARTITION BY sample_id, chrom ORDER BY p) = d THEN 0 ELSE 1 END AS opens
    FROM all_bases
),
runs AS (SELECT *, sum(opens) OVER (PARTITION BY sample_id, chrom ORDER BY p) AS run FROM marked)
SELECT sample_id, chrom, min(p) AS start, max(p) + 1 AS "end", CAST(min(d) AS INTEGER) AS depth
FROM runs GROUP BY sample_id, chrom, run
"""


def depth_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of constant depth over every contig, per sample."""
    t = Tables(spark, data_dir)
    return C.depth_runs(t.alignments, t.contigs)


def depth_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth per 1,000-base window for genome samples."""
    t = Tables(spark, data_dir)
    return C.depth_by_window(t.alignments, t.contigs)


def depth_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth per capture target for exome samples."""
    t = Tables(spark, data_dir)
    return C.depth_by_target(t.alignments, t.intervals)


def depth_by_chrom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth per contig."""
    t = Tables(spark, data_dir)
    return C.depth_by_chrom(t.alignments, t.contigs)


def _hist(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return C.depth_histogram(t.alignments, t.contigs, t.intervals)


def depth_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the assay region at or above each depth."""
    return C.depth_distribution(*_hist(spark, data_dir))


def median_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean coverage over the assay region."""
    return C.median_coverage(*_hist(spark, data_dir))


def approx_median_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast median-depth triage figure."""
    return C.approx_median_depth(*_hist(spark, data_dir))


def target_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean target coverage and 10x/20x/50x target shares per exome sample."""
    t = Tables(spark, data_dir)
    return C.target_coverage_summary(C.depth_by_target(t.alignments, t.intervals))


def merge_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged ranges per interval set and contig."""
    return _merge(Tables(spark, data_dir).intervals)
